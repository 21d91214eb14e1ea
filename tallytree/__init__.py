"""Cost attribution, resource hierarchies, label management and member documents on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

``functions``   column expressions
``sources``     reading and writing tables and files
``operators``   DataFrame-to-DataFrame transformations
``models``      forecasts and other fitted models
``jobs``        restartable batch jobs that keep stored tables up to date
``streaming``   streaming jobs that keep stored tables up to date
``plans``       named queries over a directory of input tables
``cli``         one command per job
"""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
