"""Finding benchmark items in a corpus even with other numbers, names and units filled in.

Both sides are reduced to templates, in which such tokens are typed placeholders, and their windows
are joined by hash. Wherever a document shares a window with an item, the whole item is then laid
over it and checked slot by slot: what the item says twice, the document should say twice, and
different people must stay different. Wording that many items share, such as an instruction, counts
for less than what is an item's own. Everything here is built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import array_sum, bind, with_pushdown_barrier
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    skew_safe_join,
    key_columns,
    pack_rows_with_key,
    sanitize_text,
)
from covershift.operators.skew import balanced_join
from covershift.session import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# A match must have so many of the item's own tokens, or it could be any sentence or list of values.
MIN_EVIDENCE = 4
# A window counts in full in up to so many different items, and ever less in more.
FEW_ITEMS = 4

# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, area, mass, volume, time, speed, money, share and temperature.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# A token is a number, a word, a unit sign, or one character of a script without spaces.
_CJK_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,6}}|[$€£¥%°{_CJK_RANGES}]"


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``tokens`` and, token for token, its lower-case ``template``.

    A name is a capitalized word, unless it stands between two others, as in a title.
    """
    tokens = F.col("tokens")

    def canonical(word: Column, index: Column) -> Column:
        def looks(step: int, pattern: str) -> Column:
            return F.coalesce(F.get(tokens, index + step).rlike(pattern), F.lit(False))

        in_title = looks(-1, r"^\p{Lu}") & looks(1, r"^\p{Lu}")
        is_name = (
            (F.get(tokens, index) != word) & looks(0, r"^\p{Lu}\p{Ll}") & ~in_title
        )
        starts_with_digit = (word >= "0") & (word < ":")
        return (
            F.when(starts_with_digit | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn(
            "template",
            F.transform(F.transform(tokens, lambda t: F.lower(t)), canonical),
        )
        .drop("text")
    )


def _is_placeholder(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT)


def _tokenize_lowercase(texts: DataFrame) -> DataFrame:
    return with_templates(texts).withColumn(
        "tokens", F.transform("tokens", lambda t: F.lower(t))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("place"), F.col("width"))


def _hash_windows(templates: DataFrame) -> DataFrame:
    """A row for each ``place`` of ``width`` tokens, with their ``literal`` and ``general`` hash."""
    last = F.greatest(F.size("template") - F.col("width") + 1, F.lit(1))
    literal, general = (
        F.xxhash64(_slice_window(column)) for column in ("tokens", "template")
    )
    placed = templates.withColumn("place", F.explode_outer(F.sequence(F.lit(1), last)))
    return placed.withColumns({"literal": literal, "general": general})


def _hash_item_windows(items: DataFrame) -> DataFrame:
    """The windows of items. One of placeholders alone leads to an item only word for word."""
    is_bare = F.forall(_slice_window("template"), _is_placeholder)
    general = F.when(is_bare, F.col("literal")).otherwise(F.col("general"))
    return _hash_windows(items).withColumn("general", general)


def _with_rarities(items: DataFrame) -> DataFrame:
    """Add the ``rarities`` of the tokens, each that of the rarest window which it lies in."""
    windows = _hash_item_windows(items).select("item", "place", "general", "wording")
    counts = windows.groupBy("general").agg(
        F.count_distinct("wording").alias("n_items")
    )
    common = materialize(counts.where(F.col("n_items") > FEW_ITEMS))
    rarity = F.coalesce(FEW_ITEMS / F.col("n_items"), F.lit(1.0)).alias("rarity")
    by_window = (
        balanced_join(windows, common, ["general"], ["item"], "left")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", rarity)))["rarity"].alias(
                "rarities"
            )
        )
    )
    by_token = F.transform(
        "tokens",
        lambda _, i: F.array_max(_windows_covering_token(F.col("rarities"), i)),
    )
    return items.join(by_window, "item").withColumn("rarities", by_token)


def _windows_covering_token(per_window: Column, index: Column) -> Column:
    """The values of those windows that the token at ``index``, from 0, lies in."""
    width = F.col("width")
    return F.slice(
        per_window, F.greatest(index - width + 2, F.lit(1)), F.least(width, index + 1)
    )


def _in_fully_flagged_window(flags: Column) -> Column:
    """For each token, whether ``flags`` holds throughout some window that it lies in."""
    whole = F.array_repeat(F.lit(True), F.col("width"))

    def by_window(values: Column) -> Column:
        return F.transform(
            values, lambda _, i: F.slice(values, i + 1, F.col("width")) == whole
        )

    def by_token(values: Column) -> Column:
        return F.transform(
            values,
            lambda _, i: F.array_contains(_windows_covering_token(values, i), True),
        )

    return with_pushdown_barrier(bind(bind(flags, by_window), by_token))


def _find_candidate_alignments(docs: DataFrame, spellings: DataFrame) -> DataFrame:
    """For each item and shift that a window leads to, the tokens ``found`` under the whole item."""
    either = F.explode(F.array("general", "literal")).alias("window")
    size = F.size("tokens").alias("size")
    index = _hash_item_windows(spellings).select(
        either, "item", size, F.col("place").alias("at")
    )
    widths = spellings.agg(F.collect_set("width")).first()[0] or [1]
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    windows = _hash_windows(
        _tokenize_lowercase(texts).withColumn("width", F.explode(F.lit(sorted(widths))))
    )
    windows = windows.select(*DOC_KEY_COLUMNS, "place", either)
    hits = skew_safe_join(
        windows, materialize(index.distinct()), "window", DOC_KEY_COLUMNS, "inner"
    )
    shift = F.col("shift")
    hits = hits.select(
        *DOC_KEY_COLUMNS, "item", "size", (F.col("place") - F.col("at")).alias("shift")
    )
    hits = materialize(hits.distinct())

    def under_item(column: str) -> Column:
        before = F.greatest(-shift, F.lit(0))
        part = F.slice(column, shift + before + 1, F.col("size") - before)
        return F.concat(F.array_repeat(F.lit(""), before), part)

    suspects = balanced_join(
        texts,
        hits.select(*DOC_KEY_COLUMNS).distinct(),
        DOC_KEY_COLUMNS,
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    return (
        _tokenize_lowercase(suspects.dropDuplicates(DOC_KEY_COLUMNS))
        .join(hits, DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "item", *map(under_item, ("tokens", "template")))
        .toDF(*DOC_KEY_COLUMNS, "item", "found", "found_template")
    )


def _with_scored_cells(overlays: DataFrame) -> DataFrame:
    """Add the ``cells`` of each overlay that count: its tokens, each beside the item's."""

    def cells(*more: str) -> Column:
        return F.arrays_zip("tokens", "template", "found", *more)

    def is_same(cell: Column) -> Column:
        return cell["tokens"].eqNullSafe(cell["found"])

    def is_in_conflict(cell: Column) -> Column:
        def contradicts(other: Column) -> Column:
            was_equal, is_equal = (
                cell[side] == other[side] for side in ("tokens", "found")
            )
            is_merged = ~was_equal & is_equal & (cell["template"] == NAME)
            return (cell["template"] == other["template"]) & (
                was_equal & ~is_equal | is_merged
            )

        return (
            cell["fits"]
            & _is_placeholder(cell["template"])
            & F.exists("slots", contradicts)
        )

    def is_sound(cell: Column) -> Column:
        return cell["fits"] & ~(cell["conflicts"] & (cell["template"] == NAME))

    def counts(cell: Column) -> Column:
        return cell["quoted"] | cell["sound"] & ~cell["conflicts"]

    def fits(cell: Column) -> Column:
        return is_same(cell) | cell["template"].eqNullSafe(cell["found_template"])

    slots = F.filter(
        cells("fits"), lambda cell: cell["fits"] & _is_placeholder(cell["template"])
    )
    judged = cells("quoted", "sound", "conflicts", "places", "rarities")
    return (
        overlays.withColumn(
            "fits", _in_fully_flagged_window(F.transform(cells("found_template"), fits))
        )
        .withColumn("slots", with_pushdown_barrier(F.array_distinct(slots)))
        .withColumn(
            "conflicts",
            with_pushdown_barrier(F.transform(cells("fits"), is_in_conflict)),
        )
        .withColumn(
            "sound",
            _in_fully_flagged_window(F.transform(cells("fits", "conflicts"), is_sound)),
        )
        .withColumn("quoted", _in_fully_flagged_window(F.transform(cells(), is_same)))
        .withColumn("places", F.sequence(F.lit(1), F.size("tokens")))
        .withColumn("cells", with_pushdown_barrier(F.filter(judged, counts)))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that each document holds.

    An item has leaked if windows of ``width`` tokens cover ``min_coverage`` or ``min_tokens`` of
    it, each token counting by its rarity. Names in conflict void the windows that they lie in. Two
    numbers or units may have been equal by chance, so those in conflict void only themselves. The
    result has the document's ``KEY``, ``item_id``, the plain ``coverage`` and whether the item was
    ``reparameterised``.

    A match needs ``MIN_EVIDENCE`` of the item's own tokens, anywhere in it, of which numbers count
    only in windows that are quoted word for word. So a shorter item matches nothing, and neither do
    null and empty items and texts. An item shorter than ``width`` must occur whole. Case,
    punctuation and spacing make no difference, repeated items count once, texts of any length are
    searched whole, and an empty table on either side gives an empty result.
    """

    def spelled(text: Column) -> DataFrame:
        item = F.struct("item_id", F.xxhash64("text").alias("version")).alias("item")
        items = materialize(
            _tokenize_lowercase(benchmark.select(item, text.alias("text")).distinct())
        )
        own = {
            "width": F.least(F.size("tokens"), F.lit(width)),
            "wording": F.xxhash64("template"),
        }
        return items.where(F.size("tokens") >= MIN_EVIDENCE).withColumns(own)

    def is_evidence(cell: Column) -> Column:
        return cell["quoted"] | (cell["tokens"] == cell["found"]) & (
            cell["template"] != NUMBER
        )

    # A copy that has lost its capitals has no names.
    items = spelled(sanitize_text())
    overlays = _find_candidate_alignments(
        docs, items.union(spelled(F.lower(sanitize_text())))
    )
    overlays = skew_safe_join(
        overlays, materialize(_with_rarities(items)), "item", DOC_KEY_COLUMNS, "inner"
    )
    weighed = F.transform(
        "cells", lambda cell: F.struct(cell["places"], cell["rarities"])
    )
    is_refilled = F.exists("cells", lambda cell: cell["tokens"] != cell["found"])
    enough = F.least(
        F.lit(min_tokens), min_coverage * array_sum(F.col("rarities"), "double")
    )
    # Every set that is gathered here is bounded by the length of one item or one document.
    return (
        _with_scored_cells(overlays)
        .where(F.size(F.filter("cells", is_evidence)) >= MIN_EVIDENCE)
        .groupBy(
            *DOC_KEY_COLUMNS,
            "item",
            F.size("tokens").alias("size"),
            enough.alias("enough"),
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set(weighed))).alias("covered"),
            F.bool_or(is_refilled).alias("reparameterised"),
        )
        .where(array_sum(F.col("covered.rarities"), "double") >= F.col("enough"))
        .withColumn("coverage", F.size("covered") / F.col("size"))
        .select(*DOC_KEY_COLUMNS, "item.item_id", "coverage", "reparameterised")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """For every row, ``doc_id``, whether it is ``contaminated``, and by how many items.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item that is covered most, ties
    going to the smaller id. Rows with null or repeated ids are judged each by its own text.
    """
    closest = F.min(F.struct(-F.col("coverage"), "item_id", "reparameterised"))
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            closest.alias("closest"),
        )
    )
    return (
        docs.select("doc_id", *key_columns())
        .join(leaks, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "closest.item_id",
            "coverage",
            "closest.reparameterised",
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns and repeats."""
    leaks = find_leaks(docs, benchmark, **options).select(*DOC_KEY_COLUMNS)
    return (
        pack_rows_with_key(docs)
        .join(leaks, DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
