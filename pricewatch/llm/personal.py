"""Personal data in texts: known formats, and identifiers found by their context.

Email addresses, IP addresses, card numbers and phone numbers are found by
their format. These are the seeds of a bootstrap: the word in front of a seed
is a lexical pattern, whatever the seed is made of. A pattern is trusted as far as the things it introduces
are known entities; something that a trusted pattern introduces becomes likely
itself, which in turn supports other patterns. After a few rounds over this
graph of patterns and instances, trusted patterns point at identifiers that no
format describes, such as customer or account numbers.

All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.tables import stored

# (?:(?<![...])|\G) lets a match begin only where a run of characters begins or
# where the last match ended. Other starts cannot match, and trying them would
# take time that grows with the square of a run's length.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
FOUND = "context"  # kind of an identifier that only its context gives away

# Words that hold a digit may be identifiers; those with this many may be reported.
WORD_WITH_DIGIT = r"(?<!\S)\S*[0-9]\S*"
LEAST_DIGITS = 5
# The word before the one that a seed stands in, such as "member" in "member <a@example.com>".
WORD_BEFORE_SEED = r"\s([^\s0-9]+)\s+\S*$"
BLOCK = 256  # sizes summed at a time when matches are located
CONTEXT = 60  # characters before a word that are searched for the word in front of it

ROUNDS = 3
LEAST_SEEDS = 5  # distinct seeds that a trusted pattern introduces
DOUBT = 1.0  # counts as that many unknown instances of every pattern
TRUSTED = 0.8


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is a real one."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(sizes: Column) -> Column:
    """Sum of all earlier sizes at each place of an array.

    Sums run within blocks first and then over the blocks: growing one long
    array step by step would copy it each time.
    """
    none = F.array(F.lit(0).cast("bigint"))

    def sums(array: Column, size) -> Column:
        return F.aggregate(array, none, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + size(x))))

    def join(blocks: Column) -> Column:
        offsets = sums(blocks, lambda block: F.element_at(block, -1))
        shifted = F.zip_with(
            blocks, F.slice(offsets, F.lit(1), F.size(blocks)),
            lambda block, offset: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x + offset),
        )
        return F.flatten(shifted)

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK))
    return _let(F.transform(starts, lambda at: sums(F.slice(sizes, at, F.lit(BLOCK)), lambda x: x)), join)


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """Start, end, text and preceding characters of every match; texts without ``needs`` are not searched."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string>>")
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("pieces")
    )

    def locate(found: Column) -> Column:
        pieces = F.slice(found["pieces"], F.lit(1), F.size(found["matches"]))
        sizes = F.zip_with(pieces, found["matches"], lambda piece, match: (F.length(piece) + F.length(match)).cast("bigint"))
        places = F.arrays_zip(found["matches"].alias("match"), pieces.alias("piece"), _let(sizes, _running).alias("at"))
        return F.when(F.size(found["matches"]) == 0, none).otherwise(F.transform(places, span))

    def span(place: Column) -> Column:
        start = place["at"] + F.length(place["piece"])
        return F.struct(
            start.alias("start"),
            (start + F.length(place["match"])).alias("end"),
            place["match"].alias("match"),
            F.substring(place["piece"], -CONTEXT, CONTEXT).alias("before"),
        )

    return F.when(text.rlike(needs), _let(found, locate)).otherwise(none)


def _of_kind(text: Column, rank: int, kind: str, pattern: str, needs: str) -> Column:
    valid = F.filter(_matches(text, pattern, needs), lambda m: _valid(kind, m["match"]))
    # A leading space marks the start of the text; elsewhere the first word may be cut off.
    before = lambda m: F.when(m["start"] == F.length(m["before"]), F.concat(F.lit(" "), m["before"])).otherwise(m["before"])
    return F.transform(
        valid,
        lambda m: _span(m["start"], rank, m["end"], kind).withField("instance", m["match"]).withField(
            "pattern", F.lower(F.regexp_extract(before(m), WORD_BEFORE_SEED, 1))
        ),
    )


def _seeds(text: Column) -> Column:
    """Spans of the known formats: start, rank of the kind, end, kind, and the instance with its pattern."""
    patterns, needs = (EMAIL, IP, CARD, PHONE), ("@", r"[0-9]\.[0-9]", "[0-9]", r"\+[0-9]")
    kinds = zip(KINDS, patterns, needs, strict=True)
    return F.array_sort(F.concat(*(_of_kind(text, rank, *kind) for rank, kind in enumerate(kinds))))


def _span(start: Column, rank: int, end: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """``(pattern)`` of the contexts that introduce known or likely entities.

    ``instances`` has ``pattern``, ``instance`` and ``seed``, one row per
    occurrence. A pattern's score is the mean likelihood of its distinct
    instances; an instance is as likely as its patterns make it together.
    Both sides combine before they shuffle, so a frequent pattern costs no
    more than others.
    """
    edges = stored(instances.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "patterns")
    scores = edges.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("likely"))
    for _ in range(ROUNDS):
        patterns = (
            edges.join(scores, "instance")
            .groupBy("pattern")
            .agg((F.sum("likely") / (F.count("*") + DOUBT)).alias("score"), F.sum(F.col("seed").cast("int")).alias("seeds"))
        )
        patterns = stored(patterns.where(F.col("seeds") >= LEAST_SEEDS), "patterns")
        doubt = F.exp(F.sum(F.log1p(-F.least(F.coalesce("score", F.lit(0.0)), F.lit(0.999)))))
        scores = (
            edges.join(patterns, "pattern", "left")
            .groupBy("instance")
            .agg(F.greatest(F.max(F.col("seed").cast("double")), 1 - doubt).alias("likely"))
        )
    return patterns.where(F.col("score") >= TRUSTED).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row of ``docs``.

    ``spans`` lists start, end and kind of everything found, in code points
    with the end exclusive, ordered by start and then kind: ``email``, ``ip``,
    ``card``, ``phone``, and ``context`` for identifiers that a trusted pattern
    introduces. A null or empty text has no spans. Every row keeps its own
    result, also when rows or ids repeat; other columns are ignored, whatever
    their names. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.transform(
        _matches(F.col("text"), WORD_WITH_DIGIT, "[0-9]"),
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            m["match"].alias("instance"),
            F.lower(F.regexp_extract(m["before"], r"(?<!\S)(\S+)\s*$", 1)).alias("pattern"),
        ),
    )
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", _seeds(F.col("text")).alias("seeds"), words.alias("words")
    )
    # Row numbers tell repeated ids apart; they hold because the rows are written once.
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal")
    overlaps = lambda word: F.exists("seeds", lambda s: (s["start"] < word["end"]) & (s["end"] > word["start"]))
    unknown = (
        found.select("row", F.explode(F.filter("words", lambda word: ~overlaps(word))).alias("word"))
        .select("row", "word.*")
        .where("pattern <> ''")
    )
    # A seed inside the one before it, such as the IP address of an email address, is no instance of its own.
    apart = F.filter("seeds", lambda s, k: F.coalesce(F.get("seeds", k - 1)["end"] <= s["start"], F.lit(True)))
    known = found.select(F.explode(apart).alias("seed")).where("seed.pattern <> ''")
    instances = known.select("seed.pattern", "seed.instance", F.lit(True).alias("seed")).unionByName(
        unknown.select("pattern", "instance", F.lit(False).alias("seed"))
    )
    likely = unknown.where(F.length(_digits(F.col("instance"))) >= LEAST_DIGITS)
    extra = (
        likely.join(trusted_patterns(instances), "pattern")
        .groupBy("row")
        .agg(F.collect_list(_span(F.col("start"), len(KINDS), F.col("end"), FOUND)).alias("extra"))
    )
    every = F.array_sort(F.when(F.col("extra").isNull(), F.col("seeds")).otherwise(F.concat("seeds", "extra")))
    places = F.transform("seeds", lambda s: s.dropFields("instance", "pattern")).alias("seeds")
    return found.select("id", "row", places).join(extra, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"),
    )


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table: counts and positions."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != FOUND)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
