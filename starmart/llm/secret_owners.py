"""Secrets in texts, told from examples by how many owners use the same value.

Every text is searched for values that look like credentials. A digest of each value
is then counted over the whole corpus by the distinct repositories and owners that hold
it: a value that three or more owners have is an example that people copy, such as
a key from a manual. One that stays with its owner is live if it looks random, or else
plain, like a placeholder. Digests stand for the values throughout, so that no
secret leaves its text.

Kinds, the first three of which are reported whatever the verdict:

- ``assign``: a value of 6 or more characters given to a password, token or the like
- ``access``: an access key id
- ``hex``: 24 or more hexadecimal digits
- ``service``: tokens in the published formats of common services, and web tokens
- ``key``: a private key block
- ``random``: 20 or more characters that mix digits and letters of both cases as only chance does

The last three count only outside the first, and only if they are live.

Positions are in code points, the end not included. Null and empty texts have no
secrets. Repeated rows each get their own. A null owner or repository counts as one more. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.llm.text_batches import cut_by_bytes
from starmart.storage import stored

#: In the order in which secrets with the same start are listed.
KINDS = ("assign", "access", "hex", "service", "key", "random")
COPIED_OWNERS = 3
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED = 6
PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "service": re.compile(
        r"gh[opsru]_[A-Za-z0-9]{36,}|xox[abeprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"
    ),
    "key": re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    "random": re.compile(r"[A-Za-z0-9+/_=-]{20,}"),
}
#: How a value's characters fall into digits, capitals, small letters and others.
CLASSES = str.maketrans({chr(c): "0" if chr(c).isdigit() else "A" if chr(c).isupper() else "a" if chr(c).islower() else "-" for c in range(128)})
#: Random letters and digits change their class at six places in ten, words joined by capitals and slashes at less than four.
RANDOM_TURNS = 0.45

FOUND = "start int, kind int, end int, digest binary, random boolean"


def looks_random(value: str) -> bool:
    """Whether a value has digits and letters and over three bits of information a character."""
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(s * math.log2(s) for s in shares) > 3 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def _mixed(value: str) -> bool:
    """Whether digits, capitals and small letters take turns as often as in random text, unlike in names and paths."""
    classes = value.translate(CLASSES)
    turns = sum(a != b for a, b in zip(classes[:-1], classes[1:], strict=True))
    return {"0", "A", "a"} <= set(classes) and turns >= RANDOM_TURNS * len(value) and looks_random(value)


def find_in_text(text: str) -> list[tuple]:
    """(start, kind, end, digest, random) of each value in the text that may be a secret, in order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED]
    taken = []
    for kind, name in enumerate(KINDS[1:], 1):
        if name == "service":
            taken = sorted((start, end) for start, _, end, _ in found)
        for m in PATTERNS[name].finditer(text):
            if name != "random" or _mixed(m[0]):
                found.append((m.start(), kind, m.end(), m[0]))
    found = [f for f in found if f[1] < 3 or not any(start < f[2] and f[0] < end for start, end in taken)]
    return sorted((start, kind, end, blake2b(value.encode(), digest_size=16).digest(), looks_random(value)) for start, kind, end, value in found)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "kind", "end", "digest", "random"]
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
    kind = pa.list_(pa.struct(list(zip(names, types, strict=True))))
    for batch in cut_by_bytes(batches):
        found = [[dict(zip(names, f, strict=True)) for f in find_in_text(text or "")] for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "owner", "repository")), pa.array(found, kind)], ["doc_id", "owner", "repository", "found"])


def find_secrets(docs: DataFrame, copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs`` (doc_id, owner, repository, text).

    Each secret has its ``start``, ``kind`` (a place in ``KINDS``), ``end``, ``digest``, the numbers of ``owners``
    and ``repositories`` with the same value, and its ``verdict``: copied, live or plain.
    """
    given = docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in ("owner", "repository", "text")])
    rows = given.mapInArrow(_found, f"doc_id long, owner string, repository string, found array<struct<{FOUND}>>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "found")
    values = rows.where(F.size("found") > 0).select("row", "doc_id", "owner", "repository", F.explode("found").alias("found"))
    values = values.select("row", "doc_id", "owner", "repository", "found.*")

    # Counted in three steps, since one value may be in a third of all texts.
    holders = values.groupBy("digest", "owner", "repository").count().groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    verdict = F.when(F.col("owners") >= copied_owners, "copied").when(F.col("random"), "live").otherwise("plain")
    # The rebalance lets Spark split the texts with a common value.
    judged = values.join(holders.hint("rebalance"), "digest").withColumn("verdict", verdict)
    judged = judged.where((F.col("kind") < 3) | (F.col("verdict") == "live"))
    secret = F.struct("start", "kind", "end", "digest", "owners", "repositories", "verdict")
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return rows.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def _of_kind(secrets: Column, kind: int) -> Column:
    return F.filter(secrets, lambda s: s["kind"] == kind)


def _listed(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each common kind, where all of them are, and which of them look live.

    A document's source is its owner. The table names no repositories; a source's documents in one language stand for one.
    """
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", F.col("source").alias("owner"), F.struct("source", "lang").cast("string").alias("repository"), "text")
    secrets = F.col("secrets")
    first = F.filter(secrets, lambda s: s["kind"] < 3)
    counts = [F.size(_of_kind(secrets, i)).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)]
    return find_secrets(docs).select(
        "doc_id",
        *counts,
        F.sha2(_listed(first).cast("binary"), 256).alias("base_sha256"),
        _listed(secrets).alias("spans"),
        _listed(F.filter(secrets, lambda s: s["verdict"] == "live")).alias("live_spans"),
        _listed(F.filter(secrets, lambda s: s["verdict"] == "copied")).alias("copied_spans"),
    )
