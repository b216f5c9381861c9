"""Credentials in documents, told apart by how widely each one is copied.

Patterns find candidates. A key that many owners publish is an example from
some manual; one that a single owner's repositories hold looks live. So the
distinct repositories and owners of every candidate are counted over the
whole corpus, on hashes of the values, and each finding is judged by them.

Everything is built-in Spark expressions and joins. Values themselves are
never written to intermediate tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import numbered_rows, read_table, written

#: A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 5
MASK = "[secret]"


@dataclass(frozen=True)
class Kind:
    """A pattern whose last `group` is the secret value; matches with values under `least` characters are dropped."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which findings at the same place are listed.
KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Kind("access", "AKIA[A-Z0-9]{12,}"),
    Kind("hex", "[0-9a-f]{32,}"),
    Kind("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*"),
    Kind("code_host", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Kind("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("url", r"://[^\s:/@]++:([^\s:/@]{3,}+)(?=@)", group=1),
)
_SPAN = "struct<start:int,kind:int,end:int,value_start:int,value_hash:string>"


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Every leftmost, non-overlapping match with its place in code points, from the pieces between matches."""
    pattern = F.lit(kind.pattern)
    pieces = F.split(text, kind.pattern, -1)
    found = F.arrays_zip(
        pieces.alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.length(m["whole"])
        span = F.struct(
            start.alias("start"),
            F.lit(number).alias("kind"),
            end.alias("end"),
            (end - F.length(m["value"])).alias("value_start"),
            F.sha2(m["value"], 256).alias("value_hash"),
        )
        keep = F.length(m["value"]) >= kind.least
        spans = F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.when(m["whole"].isNull(), state).otherwise(F.struct(end.alias("at"), spans.alias("spans")))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All findings in a text, by start and kind; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.flatten(F.array(*(_matches(text, k, kind) for k, kind in enumerate(KINDS)))))


def judged_values(found: DataFrame) -> DataFrame:
    """(value_hash, n_repositories, n_owners, live) of each value in `found` (repository, owner, spans).

    Counted in two steps, each pre-aggregated before its shuffle, so a value
    copied into a third of all documents costs no more than any other.
    A null owner or repository counts as one owner or repository.
    """
    held = found.select(
        F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col("repository").cast("string"), F.lit("")).alias("repository"),
        F.explode("spans.value_hash").alias("value_hash"),
    ).distinct()
    by_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    counted = by_owner.groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    return counted.withColumn("live", F.col("n_owners") < EXAMPLE_OWNERS)


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> tuple[DataFrame, DataFrame]:
    """Findings of every row of `docs` (doc_id, spans), and the verdict on every value.

    `repository` and `owner` name the columns that say where a text was
    published. Rows without findings have an empty list; rows that repeat
    a doc_id each return a row.
    """
    found = written(
        docs.select(
            "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), secret_spans(F.col("text")).alias("spans")
        ),
        "secrets",
    )
    return found.select("doc_id", "spans"), judged_values(found)


def live_values(found: DataFrame, values: DataFrame) -> DataFrame:
    """(doc_id, live, n_live, n_examples) for documents with findings; live lists the hashes that look live."""
    each = found.select("doc_id", F.explode("spans.value_hash").alias("value_hash"))
    judged = each.join(values.select("value_hash", "live"), "value_hash")
    return judged.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("live"), F.col("value_hash"))).alias("live"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_examples"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """`text` with the values of `spans` masked, from the last to the first; overlapping values give one mask."""

    def put(state: Column, s: Column) -> Column:
        inside = s["value_start"] < state["left"]
        tail = F.substring(text, s["end"] + 1, F.greatest(state["left"] - s["end"], F.lit(0)))
        merged = F.when(s["end"] >= state["left"], F.substring(state["out"], F.lit(1 + len(MASK)), F.length(state["out"])))
        rest = F.coalesce(F.when(state["masked"], merged), F.concat(tail, state["out"]))
        new = F.struct(
            s["value_start"].alias("left"), F.concat(F.lit(MASK), rest).alias("out"), F.lit(True).alias("masked")
        )
        return F.when(inside, new).otherwise(state)

    start = F.struct(F.length(text).alias("left"), F.lit("").alias("out"), F.lit(False).alias("masked"))
    last_first = F.reverse(F.array_sort(spans, lambda a, b: F.when(a["value_start"] != b["value_start"], a["value_start"] - b["value_start"]).otherwise(b["end"] - a["end"])))
    return F.aggregate(last_first, start, put, lambda s: F.concat(F.substring(text, F.lit(1), s["left"]), s["out"]))


def mask_live_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """`docs` with every live-looking value in text replaced by a mask; copied examples and all other text stay."""
    rows = numbered_rows(docs)
    published = [F.col("document")[c].alias(name) for c, name in ((repository, "repository"), (owner, "owner"))]
    found, values = find_secrets(rows.select(F.col("row").alias("doc_id"), "document.text", *published), "repository", "owner")
    live = live_values(found, values).filter("n_live > 0").select(F.col("doc_id").alias("row"), "live")
    text = F.col("document.text")
    chosen = F.filter(secret_spans(text), lambda s: F.array_contains(F.col("live"), s["value_hash"]))
    masked = F.when(F.col("live").isNotNull(), _masked(text, chosen)).otherwise(text)
    joined = rows.join(live, "row", "left")
    return joined.select(*(masked.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Findings per document: counts of the three common kinds, a digest of their places, all places, and the verdicts."""
    found, values = find_secrets(read_table(spark, tables, "documents"))
    common = F.filter("spans", lambda s: s["kind"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind.name}") for k, kind in enumerate(KINDS[:3])
    ]
    judged = live_values(found, values).select("doc_id", "n_live", "n_examples")
    return (
        found.select("doc_id", *counts, F.sha2(_listed(common), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
        .join(judged, "doc_id", "left")
        .fillna(0, ["n_live", "n_examples"])
    )
