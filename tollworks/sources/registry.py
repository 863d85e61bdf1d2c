"""Company-registry records fetched per company tax id and stacked as columns.

The fetch itself is the caller's function (a web-service client in production), applied
once per distinct key inside ``mapInPandas`` so the calls run in parallel on the
executors, batch by batch.  The top-level JSON fields become columns; nested values stay
nested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_SCHEMA = "company_id string, body string"


def fetch_bodies(keys: DataFrame, key_col: str, fetch: Callable[[str], str | None]) -> DataFrame:
    """One row per distinct key: the key and the fetched JSON text (NULL when missing)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch[key_col].astype(str)
            yield pd.DataFrame({"company_id": ids, "body": [fetch(i) for i in ids]})

    return keys.select(key_col).filter(F.col(key_col).isNotNull()).distinct().mapInPandas(run, BODY_SCHEMA)


def json_to_columns(bodies: DataFrame, schema: T.StructType) -> DataFrame:
    """Top-level fields of each JSON body as columns beside the key."""
    return bodies.select("company_id", F.from_json("body", schema).alias("_r")).select("company_id", "_r.*")


def registry_records(keys: DataFrame, key_col: str, fetch: Callable[[str], str | None],
                     schema: T.StructType) -> DataFrame:
    return json_to_columns(fetch_bodies(keys, key_col, fetch), schema)
