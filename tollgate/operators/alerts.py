"""Alert delivery through an injected sender, at least once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.requests import REQUEST_KEY

# A sender takes the card JSON and raises on a failed delivery.
Sender = Callable[[str], None]


def drop_to_folder(outbox: DataFrame, folder: str) -> DataFrame:
    """Deliver cards as JSON files in a folder; report every card as delivered.

    The folder is rewritten as a whole, so a retried delivery does not
    duplicate cards.
    """
    outbox.select(*REQUEST_KEY, "card_json").write.mode("overwrite").json(folder)
    return outbox.select(*REQUEST_KEY, F.lit(True).alias("delivered"), F.lit(None).cast("string").alias("error"))


def alert_delivery(outbox: DataFrame, sender: Sender) -> DataFrame:
    """Send every outbox card; a failed send is recorded, never raised.

    Runs on the executors with ``mapInPandas``. Delivery is at least once: a
    retried task sends its cards again.
    """
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            delivered, errors = [], []
            for inv, rec, row, card in zip(pdf["invocation_id"], pdf["rec_pos"], pdf["row_pos"], pdf["card_json"]):
                try:
                    sender(card)
                    delivered.append(True)
                    errors.append(None)
                except Exception as exc:
                    delivered.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[REQUEST_KEY].copy()
            out["delivered"] = delivered
            out["error"] = errors
            yield out
    schema = "invocation_id bigint, rec_pos int, row_pos int, delivered boolean, error string"
    return outbox.select(*REQUEST_KEY, "card_json").mapInPandas(deliver, schema)
