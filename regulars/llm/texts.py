"""What the text operators share: the table scan and the definition of white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.sources.tables import table_path

#: A regular expression's character class: the white space that separates words (ASCII only).
SPACE = r"\x20\x09-\x0D"


def documents(spark: SparkSession, src: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(src, "documents"))
