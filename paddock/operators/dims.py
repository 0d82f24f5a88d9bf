"""Code dimensions: labels of team, track, driver ... codes, and nationalities.

The game encodes these codes in one byte, so each dimension holds at most a
few hundred rows per kind whatever the size of the telemetry; that bound is
what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_KINDS = ("team", "track", "driver", "surface", "packet", "event_code", "button_flag")


def normalised_labels(code_labels: DataFrame) -> DataFrame:
    """Labels with blanks trimmed, one row per ``(kind, code)``.

    Rows equal after trimming count once; when a code still has several
    values the least (binary order) wins, and the description is the least
    non-null one.
    """
    trimmed = code_labels.select(
        F.trim("kind").alias("kind"),
        F.trim("code").alias("code"),
        F.trim("value").alias("value"),
        F.col("description"),
    )
    return trimmed.groupBy("kind", "code").agg(
        F.min("value").alias("value"), F.min("description").alias("description")
    )


def label_table(code_labels: DataFrame, kind: str, name: str) -> DataFrame:
    """``(code, <name>)`` for one kind, ready for a broadcast join."""
    return F.broadcast(
        normalised_labels(code_labels.where(F.trim("kind") == kind)).select(
            "code", F.col("value").alias(name)
        )
    )


def attach_label(df: DataFrame, code_labels: DataFrame, kind: str, id_col: str, name: str,
                 how: str = "left") -> DataFrame:
    """Join the label of ``kind`` whose code is ``id_col`` written as decimal text."""
    lab = label_table(code_labels, kind, f"_{name}")
    out = df.join(lab, df[id_col].cast("string") == lab["code"], how)
    return out.drop("code").withColumnRenamed(f"_{name}", name)


def nationality_table(nationalities: DataFrame) -> DataFrame:
    return F.broadcast(nationalities)
