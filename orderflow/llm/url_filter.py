"""Filtering URLs against a long list of rules held as a sorted digest array.

A rule is a host and the start of a path, such as ``example.org/en/1``. The list
is written to one file: 64-bit hashes in ascending order, then the rule texts.
Executors map the file into memory, so that workers share its pages and a list
of many millions of rules costs no heap. A URL is looked up under each of its
possible rules by binary search over whole batches, and a hit counts only if the
stored rule text is the same, since hashes can collide.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# The rules of the crawl's own sites, by host and start of path.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lowered."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_digest_file(rules: Mapping[str, str], path: str) -> None:
    """Write rules as: header length, header, hashes, text offsets, verdicts, texts.

    The header lists the lengths that rules' paths have, so that only starts of
    a URL's path with such a length are looked up.
    """
    texts = [rule.encode() for rule in rules]
    digests = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))
    order = np.argsort(digests, kind="stable")
    offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in order])]).astype(np.int64)
    verdicts = np.array([rules[texts[i].decode()] == ALLOW for i in order], np.uint8)
    lengths = sorted({len(rule.partition("/")[2]) + 1 for rule in rules}, reverse=True)
    header = json.dumps({"n": len(texts), "path_lengths": lengths}).encode()
    header += b" " * (-(len(header) + 8) % 8)
    with open(path, "wb") as out:
        for part in (np.int64(len(header)), header, digests[order], offsets, verdicts):
            out.write(part if isinstance(part, bytes) else part.tobytes())
        out.writelines(texts[i] for i in order)


class DigestArray:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        at = 8 + int(data[:8].view(np.int64)[0])
        header = json.loads(data[8:at].tobytes())
        n, self.path_lengths = header["n"], header["path_lengths"]
        self.digests = data[at : at + 8 * n].view(np.uint64)
        self.offsets = data[at + 8 * n : at + 16 * n + 8].view(np.int64)
        self.allows = data[at + 16 * n + 8 : at + 17 * n + 8]
        self.texts = data[at + 17 * n + 8 :]

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Index of each candidate's rule, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        found = np.full(len(candidates), -1)
        at = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests):
            k = at[i]
            while k < len(self.digests) and self.digests[k] == digests[i]:
                if self.text(k) == candidates[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def text(self, k: int) -> bytes:
        return self.texts[self.offsets[k] : self.offsets[k + 1]].tobytes()


def candidates_of(host: str, path: str, path_lengths: list[int]) -> Iterator[bytes]:
    """Every rule that would fit: the host and its parents, with starts of the path."""
    while host:
        for length in path_lengths:
            if length <= len(path):
                yield (host + path[:length]).encode()
        host = host.partition(".")[2]


def _look_up(name: str):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = DigestArray(SparkFiles.get(name))
        for batch in batches:
            rows, texts = [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                for text in candidates_of(host, path, rules.path_lengths):
                    rows.append(i)
                    texts.append(text)
            best: dict[int, tuple[int, int]] = {}
            found = rules.find(texts) if len(rules.digests) else np.array([], int)
            for c in np.flatnonzero(found >= 0):
                # Candidates of a URL come with the longest host first, which
                # therefore wins between rules of equal length.
                if len(texts[c]) > best.get(rows[c], (0, 0))[0]:
                    best[rows[c]] = (len(texts[c]), found[c])
            rule = [rules.text(best[i][1]).decode() if i in best else None for i in range(len(batch))]
            allows = [bool(rules.allows[best[i][1]]) if i in best else None for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(allows, pa.bool_())], [*batch.schema.names, "rule", "allows"]
            )

    return look_up


def filter_urls(pages: DataFrame, rules: Mapping[str, str], otherwise: str = ALLOW) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's path. URLs that no rule fits get the verdict ``otherwise``.

    Reads ``page_id`` and ``url``; other columns are ignored. One row per input
    row with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A
    null URL, or one without ``://``, has an empty host and path.
    """
    context = pages.sparkSession.sparkContext
    name = f"rules-{uuid.uuid4().hex}"
    file = os.path.join(tempfile.mkdtemp(prefix="rules-"), name)
    write_digest_file(rules, file)
    context.addFile(file)  # every executor fetches its copy, also one that joins later
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    id_type = parts.schema["page_id"].dataType.simpleString()
    found = parts.mapInArrow(_look_up(name), f"page_id {id_type}, host string, path string, rule string, allows boolean")
    verdict = F.when(F.col("allows"), ALLOW).when(~F.col("allows"), BLOCK).otherwise(otherwise)
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
