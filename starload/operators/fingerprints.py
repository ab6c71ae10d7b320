"""Recognising files by what they hold: the same lines equally often, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import blank_to_null
from starload.operators.quality import line_digest


def file_fingerprints(lines: DataFrame, file: str = "batch_id") -> DataFrame:
    """``(file, fingerprint, lines)`` for each file that has lines.

    Equal lines are counted first. Each distinct line then gives one hash of its text and count, and the
    hashes are combined by exclusive or, which knows no order. So no file is ever sorted or gathered in
    one task. Empty text counts as null, and the file's own name plays no part.
    """
    columns = [x for x in lines.columns if x != file]
    plain = lines.select(file, *[blank_to_null(x).alias(x) for x in columns])
    counted = plain.groupBy(file, line_digest(columns).alias("line")).agg(F.count("*").alias("n"))
    mixed = [F.bit_xor(F.xxhash64(F.lit(seed), "line", "n")) for seed in (1, 2)]
    total = F.sum("n")
    return counted.groupBy(file).agg(F.struct(*mixed, total, F.count("*")).alias("fingerprint"), total.alias("lines"))


def originals(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Each upload that has lines, with the earliest upload of the same content (itself, if none came
    before it; ties go to the smallest run id): ``(run_id, original_run_id, lines)``."""
    files = uploads.select("run_id", "batch_id", "triggered_at").join(file_fingerprints(lines), "batch_id")
    first = files.groupBy("fingerprint").agg(F.min(F.struct("triggered_at", "run_id")).getField("run_id").alias("original_run_id"))
    return files.join(first, "fingerprint").select("run_id", "original_run_id", "lines")
