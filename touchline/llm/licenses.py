"""Licence statements in documents by ordered signature rules.

A keyword search decides which rules can match a text at all; only those patterns run. Where
detections overlap, priority decides: one that lies inside another of equal or higher priority is
dropped. Fixed phrases are also counted word by word, across line ends and punctuation.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.license_rules import PHRASES, Rule, all_rules

LOWER = {i: i + 32 for i in range(65, 91)}
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_WORD, _GAP = rb"0-9a-z\x80-\xff", rb"[^0-9a-z\x80-\xff]+"


@lru_cache
def _rules_by_keyword() -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {}
    for rule in all_rules():
        out.setdefault(rule.keyword, []).append(rule)
    return out


@lru_cache
def _phrases() -> list[tuple[bytes, re.Pattern, str]]:
    return [
        (p.split()[0].encode(), re.compile(rb"(?<![%s])%s(?![%s])" % (_WORD, _GAP.join(p.encode().split()), _WORD)), label)
        for p, label in PHRASES.items()
    ]


def detections(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, label, confidence)`` in lower-case ``text``, in order of position."""
    found = sorted(
        (m.start(), -m.end(), -rule.priority, rule.label, rule.confidence)
        for keyword, rules in _rules_by_keyword().items() if keyword in text
        for rule in rules for m in rule.pattern.finditer(text)
    )
    # In this order whatever contains a detection comes before it, so the furthest end so far of
    # every priority tells whether one does.
    kept, reach = [], Counter()
    for start, end, priority, label, confidence in found:
        if all(reach[p] < -end for p in reach if p <= priority):
            kept.append((start, -end, label, confidence))
        reach[priority] = max(reach[priority], -end)
    return kept


def phrase_places(data: bytes) -> tuple[int, list[int], list[str]]:
    """Words of lower-case UTF-8 ``data``, the first word of every phrase in it, and their labels."""
    inside = IN_WORD[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else np.zeros(0, np.int64)
    at, labels = [], []
    for first, pattern, label in _phrases():
        if first in data:
            places = [m.start() for m in pattern.finditer(data)]
            at += np.searchsorted(starts, places).tolist()
            labels += [label] * len(places)
    return len(starts), at, labels


_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, found array<struct<start: int, end: int, label: string, confidence: double>>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its words; number, first and last word of the
    fixed phrases; their labels and all labels (sorted, comma-joined); the highest confidence; and
    every detection with its character span. A text that is null or has no licence has no labels,
    a score of 0 and null places. Other columns are not read."""

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lower = (text or "").translate(LOWER) if text and not text.isascii() else (text or "").lower()
                n, at, base = phrase_places(lower.encode("utf-8", "replace"))
                found = detections(lower)
                score = max([1.0 * bool(base) * 0.5, *(d[3] for d in found)])
                rows.append({
                    "doc_id": doc_id, "n_words": n, "n_base": len(at), "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(set(base))), "labels": ",".join(sorted({*base, *(d[2] for d in found)})), "score": score,
                    "found": [dict(zip(("start", "end", "label", "confidence"), d)) for d in found],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("confidence", pa.float64())])
    whole = [(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    arrow = pa.schema([*whole, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("found", pa.list_(span))])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, _SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
