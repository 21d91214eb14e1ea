"""Deterministic pseudonymization of billing ids, so that data can be shared without them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import with_columns_once

# HMAC-SHA256 (RFC 2104): the block size, and the inner and outer pad bytes.
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)
_TOKEN_LENGTH = 32


def mask_billing(billing: DataFrame, secret: str) -> DataFrame:
    """Tokenize account, project, organization and folder ids; null out project names and labels.

    A token is the id's truncated HMAC, keyed by ``secret``. An id maps to the same token in every
    column, so totals by account, project or folder are preserved. Nulls stay null.
    """
    with_key = with_columns_once(billing, {"_key": _build_hmac_pads(billing, secret)})
    segments = F.split("project.ancestry_numbers", "/")
    masked_segments = F.transform(
        segments, lambda x: F.when(x == "", x).otherwise(_hmac_token(x))
    )
    project = (
        F.col("project")
        .withField("id", _hmac_token(F.col("project.id")))
        .withField("name", F.lit(None).cast("string"))
        .withField("ancestry_numbers", F.array_join(masked_segments, "/"))
    )
    masked_cols = {
        "billing_account_id": _hmac_token(F.col("billing_account_id")),
        "project": project,
    }
    for name in ("labels", "system_labels"):
        masked_cols[name] = F.lit(None).cast(billing.schema[name].dataType)
    return with_key.withColumns(masked_cols).drop("_key")


def _build_hmac_pads(billing: DataFrame, secret: str) -> Column:
    """Return the inner and outer padded HMAC keys as a scalar subquery.

    A literal would expose them in the query plan, and therefore in the event log.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    pads = [
        bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0")) for pad in _PADS
    ]
    return billing.sparkSession.createDataFrame(
        [(pads,)], "pads array<binary>"
    ).scalar()


def _hmac_token(text: Column) -> Column:
    inner_hash = F.unhex(F.sha2(F.concat(F.col("_key")[0], text.cast("binary")), 256))
    return F.substring(
        F.sha2(F.concat(F.col("_key")[1], inner_hash), 256), 1, _TOKEN_LENGTH
    )
