"""What the text operators share: word patterns, the hold-out rule and writing tables between steps."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.session import new_run_dir

# Words are runs of anything but ASCII white space.
find_words = re.compile(r"[^ \t-\r]+").findall


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only; other letters keep their case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared folder and return the written table.

    Later steps read only the columns they need, and a lost executor costs a
    re-read of files instead of another pass over the texts.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``: a stable split into training and held-out rows."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds
