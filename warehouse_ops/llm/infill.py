"""Fill-in-the-middle training texts: cut a document in three and move its middle to the end.

A model that reads such texts learns to write what belongs between a given beginning and end.
One regular expression a row does the cutting: ``regexp_count`` gives the number ``n`` of code
points, two cuts ``a <= b`` are drawn from a hash of the document's key, and a pattern with the
groups ``.{a}``, ``.{b - a}`` and the rest captures prefix, middle and suffix in one match. The
groups are possessive, so a match never goes back, and a text costs time in proportion to its
length. Rows are independent: nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK_PATTERN = "<[PSM]>"
#: Order of the groups in each form: prefix, suffix, middle or suffix, prefix, middle.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
#: Code points are counted in blocks of this many, so that a long text makes no entry for each of them.
BLOCK = 1024


def count_units(text: Column) -> Column:
    """Number of code points in ``text``."""
    block = f".{{{BLOCK}}}"
    rest = F.regexp_replace(text, F.lit(f"(?s)\\A(?:{block})*+"), F.lit(""))
    return F.regexp_count(text, F.lit(f"(?s){block}")).cast("long") * BLOCK + F.regexp_count(rest, F.lit("(?s)."))


def draws(key: Column, seed: int, count: int = 4) -> list[Column]:
    """``count`` (8 at most) 32-bit numbers for each key, the same ones in every run; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def infill_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                 moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm``, ``spm`` (suffix first) or ``plain`` for texts that stay as they are:
    empty and null ones, those that hold a mark themselves, and all but ``moved_percent`` of the
    others. ``suffix_first_percent`` of the moved ones are ``spm``. Their lengths are null if
    ``plain``, and ``output`` is then the text (empty for null). Prefix, middle or suffix may be
    empty. Equal rows get equal results; own columns with the names of the new ones are replaced.
    """
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in made]
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                       F.array(*draws(F.col(key), seed)).alias("_draws"))
    rows = rows.withColumn("n", count_units(F.col("_text")))
    cut = lambda k: F.col("_draws")[k] % (F.col("n") + 1)
    plain = (F.col("n") == 0) | F.col("_text").rlike(MARK_PATTERN) | (F.col("_draws")[2] % 100 >= moved_percent)
    form = F.when(plain, "plain").when(F.col("_draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("_doc", "_text", "n", form.alias("form"), F.least(cut(0), cut(1)).alias("_a"),
                       F.greatest(cut(0), cut(1)).alias("_b"))
    moved = F.col("form") != "plain"
    pattern = F.format_string("(?s)\\A(.{%d}+)(.{%d}+)(.*+)\\z", F.col("_a"), F.col("_b") - F.col("_a"))
    order = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    return rows.select(
        *own, "n", "form", F.when(moved, F.col("_a")).alias("prefix_chars"),
        F.when(moved, F.col("_b") - F.col("_a")).alias("middle_chars"),
        F.when(moved, F.regexp_replace("_text", pattern, order)).otherwise(F.col("_text")).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``infill_texts`` made ``output`` from."""
    parts = F.split(output, MARK_PATTERN)
    joined = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(
        F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(joined)
