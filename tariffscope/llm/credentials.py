"""Finding secrets in texts, and linking the parts of multipart credentials.

Three kinds of match are reported wherever they occur: values assigned to a
password-like name, access key identifiers, and long hexadecimal strings. Two
weak kinds are reported only with a complementary part on either side, at most
``SCOPE`` characters between the two: a bare 40-character key beside an access
identifier, and an endpoint beside an identifier or an assigned value.

Positions are found once per text. Each part then meets the complementary ones
whose scope it lies in: both are laid over cells of ``SCOPE`` characters and joined
by text and cell. Spans of one kind never overlap, so a cell holds a bounded
number of them, however long the text is.

Parts form a credential around a leading one. A key, an endpoint or an assigned
value follows the nearest complementary part (of two as near, the first one); an
endpoint beside an assigned value belongs to whatever that value follows.

Defined results: a NULL text counts as empty and has no spans. Rows that repeat
are separate texts. Positions count characters from 0, ends excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

SCOPE = 200

_ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KEY = r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
_ENDPOINT = r"""(?:https?|s3|jdbc|postgres|mysql|redis)://[^\x20\x09-\x0D"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?(?![0-9.])"""

# Kind: pattern, group whose length counts, least length, always reported.
KINDS: dict[str, tuple[str, int, int, bool]] = {
    "assign": (_ASSIGNED, 2, 6, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, True),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, True),
    "key": (_KEY, 0, 40, False),
    "endpoint": (_ENDPOINT, 0, 1, False),
}
# The kinds that a part can follow. Weak kinds need one of them in their scope.
COMPLEMENTS = {"key": ["access"], "endpoint": ["assign", "access"], "assign": ["access"]}
STRONG = [kind for kind, rule in KINDS.items() if rule[3]]


def _matches(text: Column, kind: str) -> Column:
    """Every match as (gap since the last one, width, whether it is long enough)."""
    pattern, group, least, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    match = F.arrays_zip(gaps.alias("gap"), whole.alias("all"), measured.alias("part"))
    found = F.transform(
        F.slice(match, 1, F.size(whole)),
        lambda m: F.struct(
            F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["all"]).alias("width"),
            (F.char_length(m["part"]) >= least).alias("valid"),
        ),
    )
    return F.when(text.rlike(pattern), found)


def _cells(scope: int) -> Column:
    """The cells that a span and ``scope`` characters on either side of it touch."""
    return F.explode(F.sequence(F.floor((F.col("start") - scope) / SCOPE), F.floor((F.col("end") + scope) / SCOPE)))


def _followed(spans: DataFrame) -> DataFrame:
    """The spans to report, each with the nearest complementary part as ``beside`` (gap, start, kind) if there is one."""
    leading = sorted({kind for kinds in COMPLEMENTS.values() for kind in kinds})
    leaders = spans.where(F.col("kind").isin(leading)).select(
        "row", _cells(SCOPE).alias("cell"), F.struct("start", "kind", "end").alias("leader")
    )
    followers = spans.where(F.col("kind").isin(list(COMPLEMENTS))).select("*", _cells(0).alias("cell"))
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits = fits | ((F.col("kind") == kind) & F.col("leader.kind").isin(others))
    gap = F.greatest(F.col("leader.start") - F.col("end"), F.col("start") - F.col("leader.end"), F.lit(0))
    beside = F.struct(gap.alias("gap"), "leader.start", "leader.kind").alias("beside")
    met = followers.join(leaders, ["row", "cell"]).where(fits & (gap <= SCOPE)).select(*spans.columns, beside)
    alone = spans.where(F.col("kind").isin(STRONG)).select("*", F.lit(None).cast(met.schema["beside"].dataType).alias("beside"))
    return met.unionByName(alone).groupBy(spans.columns).agg(F.min("beside").alias("beside"))


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, kind, end, weak, credential) in order of start.

    Kinds with the same start are in the order of ``KINDS``. Parts of one credential
    share ``credential``, the start of its leading part; hexadecimal strings have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), *[_matches(whole, k).alias(k) for k in KINDS])
    # The row number is fixed once it is stored.
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))

    each = [
        found.where(F.col(k).isNotNull()).select("row", F.lit(k).alias("kind"), F.posexplode(k).alias("place", "match"))
        for k in KINDS
    ]
    matches = each[0]
    for more in each[1:]:
        matches = matches.unionByName(more)
    before = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.width")).over(before)
    spans = cut_lineage(
        matches.select("row", "kind", end.alias("end"), "match.width", "match.valid")
        .where("valid")
        .select("row", "kind", (F.col("end") - F.col("width")).alias("start"), "end")
    )
    weak = ~F.col("kind").isin(STRONG)
    # An assigned value and the endpoints beside it meet at the value's start.
    reported = _followed(spans).withColumn("at", F.when(weak, F.col("beside.start")).otherwise(F.col("start")))
    value_follows = F.max(F.when(F.col("kind") == "assign", F.col("beside.start"))).over(Window.partitionBy("row", "at"))
    credential = F.when(F.col("kind") != "hex", F.coalesce(value_follows, "at")).alias("credential")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", "end", weak.alias("weak"), credential)
    by_row = reported.select("row", span.alias("span")).groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,order:bigint,kind:string,end:bigint,weak:boolean,credential:bigint>>")
    return found.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )
