"""Labelling operators: pick or derive the target label and its numeric code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwatch.functions import rules as R


def label_strict(df: DataFrame, out: str = "label") -> DataFrame:
    """Add ``label`` by the strict rule (day needs bright sky and lamp off)."""
    return df.withColumn(out, R.label_strict("light_intensity", "voltage"))


def resolve_label(df: DataFrame, prefer: tuple[str, ...] = ("class", "label"),
                  out: str = "label") -> DataFrame:
    """Use the first existing column of ``prefer`` as ``out``; else derive the strict label."""
    for name in prefer:
        if name in df.columns:
            if name == out:
                return df
            return df.withColumnRenamed(name, out) if out not in df.columns else \
                df.drop(out).withColumnRenamed(name, out)
    return label_strict(df, out)


def encode_label(df: DataFrame, label: str = "label", out: str = "label_numeric",
                 mapping: dict[str, int] | None = None) -> DataFrame:
    """Add the numeric code (Siang 0, Senja 1, Malam 2); other labels give NULL."""
    return df.withColumn(out, R.label_code(label, mapping))


def label_readings(cleaned: DataFrame) -> DataFrame:
    """The labelled table: the class becomes ``label`` and gets its code."""
    return resolve_label(cleaned).transform(encode_label)


def select_features(df: DataFrame, target: str = "class",
                    identifiers: tuple[str, ...] = ("device_id", "seq")) -> DataFrame:
    """What a model may see: every numeric column but the identifiers, and the target.

    Columns are chosen by type, so texts, dates and times drop out whatever
    their names.  All rows stay, those with missing values too.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in (target, *identifiers)]
    return df.select(*numeric, target)
