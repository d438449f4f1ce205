"""Find credentials in texts and tell live ones from copied examples.

Patterns find candidates. Each candidate's hash is then counted over the whole
corpus by the distinct repositories and owners that hold it: a value that several
owners share is an example from some manual, the sooner the more repositories hold
it. One owner's value looks live, however many of its repositories repeat it.
``spans`` holds all candidates of the plain patterns, and opaque tokens only where
ownership says that they are live.

Owners are ``source`` values and every document is a repository. Only built-in
functions run here. Null texts hold no secrets; a null source is an owner of
its own; repeated rows count as one repository.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from storelens.runtime import new_run_dir

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "opaque": r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}",
}
"""Kinds in the order in which spans of one start are listed; the last is not a plain one."""
PLAIN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 12
EXAMPLE_OWNERS = 3
"""Distinct owners from which a value counts as a widely copied example."""
EXAMPLE_REPOSITORIES = 10
"""Distinct repositories from which a value of two owners counts as one too."""
MASK = "[secret]"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _candidates(kind: str) -> Column:
    """Spans of one kind in ``text``: code points from ``start`` to before ``end``."""
    pattern, order = F.lit(PATTERNS[kind]), list(PATTERNS).index(kind)
    # Text between matches and the matches themselves alternate; their lengths add up to positions.
    between, matches = F.split("text", PATTERNS[kind], -1), F.regexp_extract_all("text", pattern, F.lit(0))
    # One running sum for all matches: where each ends.
    nothing = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("ends"))

    def step(so_far: Column, lengths: Column) -> Column:
        end = so_far["sum"] + lengths
        return F.struct(end.alias("sum"), F.array_append(so_far["ends"], end).alias("ends"))

    # ``between`` holds one part more than there are matches.
    pieces = F.filter(F.arrays_zip(matches.alias("match"), between.alias("between")), lambda p: p["match"].isNotNull())

    def ends(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.length(p["match"]) + F.length(p["between"]))
        return F.aggregate(lengths, nothing, step, lambda all_: all_["ends"])

    def span(found: Column) -> Column:
        match, end = found["match"], found["end"]
        value = F.regexp_extract(match, ASSIGNED, 1) if kind == "assign" else match
        return F.struct((end - F.length(match)).alias("start"), F.lit(order).alias("order"), end.alias("end"), value.alias("value"))

    spans = _with(pieces, lambda p: F.transform(F.arrays_zip(F.transform(p, lambda x: x["match"]).alias("match"), ends(p).alias("end")), span))
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    return F.when(F.col("text").rlike(PATTERNS[kind]), spans)


def _found() -> Column:
    """All candidates of ``text`` by start, then kind. Opaque tokens that meet a plain one are left out."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,value:string>>")
    plain = F.concat(*(F.coalesce(_candidates(k), none) for k in PLAIN_KINDS))
    opaque = F.coalesce(_candidates("opaque"), none)
    apart = lambda plain: F.filter(opaque, lambda o: ~F.exists(plain, lambda p: (p["start"] < o["end"]) & (o["start"] < p["end"])))
    return _with(plain, lambda plain: F.array_sort(F.concat(plain, apart(plain))))


def _examples(found: DataFrame) -> DataFrame:
    """``(hashes, examples)`` for every distinct list of candidate hashes that
    holds widely copied ones. ``found``: ``doc_id``, ``source``, ``hashes``."""
    held = found.select("doc_id", "source", F.explode("hashes").alias("hash")).distinct()
    owners = held.groupBy("hash", "source").agg(F.count("*").alias("repositories"))
    common = owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")).where(
        (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)).select("hash")
    lists = found.select("hashes").distinct()
    return (lists.select("hashes", F.explode("hashes").alias("hash")).join(common, "hash")
            .groupBy("hashes").agg(F.collect_set("hash").alias("examples")))


def _hashes() -> Column:
    return F.transform("found", lambda s: F.xxhash64(s["value"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, plain, live, spans)`` for every document; each is a list of
    ``start``, ``order`` (place of the kind in :data:`PATTERNS`) and ``end``:
    the plain candidates, those of any kind that look live, and all reported."""
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'secrets')}/found"
    # Written without texts, so they are searched once and only small rows move.
    docs.select("doc_id", "source", _found().alias("found")).select(
        "doc_id", "source", _hashes().alias("hashes"),
        F.transform("found", lambda s: F.struct(s["start"], s["order"], s["end"])).alias("found")).write.parquet(path)
    found = spark.read.parquet(path)
    some, nothing = found.where(F.size("hashes") > 0), found.where("coalesce(size(hashes), 0) <= 0")
    judged = some.join(_examples(some), "hashes", "left").unionByName(nothing, allowMissingColumns=True)
    spans = F.coalesce("found", F.array().cast("array<struct<start:int,order:int,end:int>>"))
    known = F.coalesce("examples", F.array().cast("array<bigint>"))
    live = F.filter(spans, lambda s, i: ~F.array_contains(known, F.get("hashes", i)))
    is_plain = lambda s: s["order"] < len(PLAIN_KINDS)
    return judged.select("doc_id", F.filter(spans, is_plain).alias("plain"), live.alias("live"),
                         F.array_sort(F.concat(F.filter(spans, is_plain), F.filter(live, lambda s: ~is_plain(s)))).alias("spans"))


def span_text(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by a mask;
    copied examples stay."""
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), "doc_id", "source", "text")
    found = whole.withColumn("found", _found()).withColumn("hashes", _hashes())
    some = found.where(F.size("hashes") > 0)
    judged = some.join(_examples(some.select("doc_id", "source", "hashes")), "hashes", "left")
    known = F.coalesce("examples", F.array().cast("array<bigint>"))
    live = F.filter("found", lambda s, i: ~F.array_contains(known, F.get("hashes", i)))
    # A span's value is its last part. Values that overlap share one mask.
    hidden = F.array_sort(F.transform(live, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def hide(so_far: Column, s: Column) -> Column:
        before = F.substring("text", so_far["at"] + 1, s["start"] - so_far["at"])
        apart = (s["start"] >= so_far["at"]) & ((s["start"] > so_far["at"]) | (F.size(so_far["parts"]) == 0))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(so_far["parts"], F.array(before, F.lit(MASK)))).otherwise(so_far["parts"]).alias("parts"))

    masked = F.aggregate(hidden, begin, hide, lambda all_: F.concat(F.array_join(all_["parts"], ""), F.substring("text", all_["at"] + 1, F.length("text"))))
    clean = found.where("coalesce(size(hashes), 0) <= 0").select("doc.*")
    return judged.select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*").unionByName(clean)
