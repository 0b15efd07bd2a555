"""Secret scans weighed by how widely a secret is copied.

Patterns find candidate secrets in every text. The hash of each candidate is then counted
over the whole corpus by distinct repositories and owners: a value that many owners hold is
an example copied from documentation, one that a single owner holds looks live. Long random
tokens that no pattern names are reported only if they belong to one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table
from dimcraft.sources.tables import work_dir

#: Kind of secret, its pattern, the group that holds the value, and the value's least length.
#: In the order in which spans with one start are listed.
KINDS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    ("hex", r"([0-9a-f]{32,})", 1, 32),
]
#: Tokens without a known form, delimited on both sides; ``looks_random`` tells secrets from addresses and names.
OWNED = ("owned", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,})(?![A-Za-z0-9+/_-])", 1, 24)

#: Where a letter meets a digit, or a capital after a small letter doesn't begin a word, as names seldom have it.
CHANGES = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z](?![a-z]{2}))"

NO_SPANS = "array<struct<start:int,kind:int,end:int,hash:string>>"


def match_spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end, hash of the value).

    Positions are code points, ends exclusive. Matches whose value is shorter than ``least`` are
    dropped after matching. Starts follow from the lengths of the texts between the matches.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.array().cast(NO_SPANS)

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.sha2(m["value"], 256).alias("hash"))
        more = F.when(F.length(m["value"]) >= least, F.array(span)).otherwise(empty)
        return F.struct(F.coalesce(end, state["at"]).alias("at"), F.concat(state["spans"], more).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def looks_random(token: Column, least: int = 16) -> Column:
    """Whether letters and digits are mixed, and the pieces between ``/+_-`` that change often have ``least`` characters in all.

    Web addresses, paths and dates are made of words and numbers, and their few short codes stay below that.
    """
    def often(piece: Column) -> Column:
        return 7 * F.regexp_count(piece, F.lit(CHANGES)) > F.least(F.length(piece) + 2, F.lit(27))

    pieces = F.filter(F.split(token, "[/+_-]+"), often)
    return token.rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]") & (F.length(F.array_join(pieces, "")) >= least)


def candidate_spans(text: Column) -> Column:
    """Spans of all kinds in order of start, then kind; random tokens only where no named secret overlaps."""
    named = F.concat(*[match_spans(text, k, *kind[1:]) for k, kind in enumerate(KINDS)])
    tokens = F.filter(
        match_spans(text, len(KINDS), *OWNED[1:]),
        lambda s: looks_random(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
        & ~F.exists(named, lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"])),
    )
    return F.array_sort(F.concat(named, tokens))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
    repository_col: str = "doc_id", example_owners: int = 5,
) -> DataFrame:
    """One row per row of ``docs`` with ``spans``: array of (start, kind, end, owners, repositories, example).

    ``owners`` and ``repositories`` count where the same value occurs in the whole corpus, and a
    value of ``example_owners`` or more owners is an ``example``. Random tokens are kept only with
    one owner. A NULL text is empty, a NULL owner or repository counts as one more of its kind,
    and repeated rows are judged separately. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
        F.monotonically_increasing_id().alias("row"), candidate_spans(F.coalesce(text_col, F.lit(""))).alias("found"),
    ).checkpoint()
    each = found.select("doc_id", "row", "owner", "repository", F.explode("found").alias("s")).select(
        "doc_id", "row", "owner", "repository", "s.*"
    )
    held = (
        each.groupBy("hash", "owner", "repository").agg(F.count("*"))  # once per repository, however often it repeats
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        each.join(held, "hash").where((F.col("kind") < len(KINDS)) | (F.col("owners") == 1))
        .groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "owners", "repositories", (F.col("owners") >= example_owners).alias("example")
        ))).alias("spans"))
    )
    kept = found.where(F.size("found") > 0).select("doc_id", "row").join(judged.drop("doc_id"), "row", "left")
    none = F.array().cast(judged.schema["spans"].dataType)
    return kept.select("doc_id", F.coalesce("spans", none).alias("spans")).unionByName(
        found.where(F.size("found") == 0).select("doc_id", none.alias("spans"))
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret that isn't a copied example replaced by ``mask``; ``n_chars`` follows the text.

    Only documents with a finding are joined with their spans; all others pass unshuffled. Spans
    belong to an id and its text, so NULL and repeated ids do no harm. A NULL text stays NULL.
    """
    owner = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = F.sha2(F.concat(owner, F.lit(" "), F.coalesce("text", F.lit(""))), 256)
    live = find_secrets(docs.withColumn("_key", key), id_col="_key", **options).select(
        F.col("doc_id").alias("_key"), F.filter("spans", lambda s: ~s["example"]).alias("_live")
    ).where(F.size("_live") > 0).dropDuplicates(["_key"])
    text = F.coalesce("text", F.lit(""))
    suspect = F.lit(False)
    for _, pattern, _, _ in [*KINDS, OWNED]:
        suspect = suspect | text.rlike(pattern)

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.when(s["end"] <= state["at"], state).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(state["text"], F.when(s["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise("")).alias("text"),
        ))

    masked = F.aggregate(
        "_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    hit = docs.where(suspect).withColumn("_key", key).join(live, "_key", "left")
    hit = hit.withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(masked))
    hit = hit.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return hit.select(docs.columns).unionByName(docs.where(~suspect))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, each site being an owner and each document a repository of its own."""
    names = F.array(*[F.lit(k[0]) for k in [*KINDS, OWNED]])
    found = find_secrets(read_table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of_kind(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")

    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{kind[0]}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), of_kind(len(KINDS)).alias("n_owned"),
        F.size(F.filter("spans", lambda s: s["example"])).cast("long").alias("n_example"),
    )
