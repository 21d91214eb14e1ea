"""Text corpus preprocessing for language model training.

``licences``         licence tags and notices, and the uses they permit
``quality``          heuristic filters, run as a cascade ordered by rejection rate per unit cost
``language``         language identification with character models
``line_dedup``       near-duplicate line detection across the corpus
``jaccard_join``     exact similarity join for near-duplicate documents
``suffix_dedup``     deduplication of byte strings found in an earlier document
``substring_dedup``  deduplication of repeated word sequences
``mixing``           resampling of sources to target weights
``bpe``              byte-level BPE encoding and decoding
``neighbours``       nearest-neighbour search over embeddings by inner product
``queries``          entry points that apply each of these to a directory of tables

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. In all operators, null
text is treated as empty, null ids sort last, and an added column replaces any input column of the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
