"""Delivered CSV entry files, stored one row per physical line.

``parse_entry_lines`` turns the lines of every delivered file into typed
entry rows and sets malformed lines aside with a reason.  Each line is
parsed on its own with Spark's regular-expression functions (RFC 4180
grammar: comma-separated fields, optionally wrapped in double quotes, a
doubled quote inside standing for one), so the work is spread over all
lines of all files, however large one file is, and stays in the JVM.

Line 1 of every file is the header of the delivery layout
(``ENTRY_FILE_HEADER``), and a file with another header stops the job.  A
leading byte-order mark on the header is ignored, a trailing carriage return
is dropped from every line, and blank lines are skipped.

``redelivered_files`` finds files whose content repeats an earlier
delivery.  Files are first grouped by an order-aware additive fingerprint
(sums of per-line hashes of line number and text, computed with partial
aggregation, never by gathering a file's lines in one place); every
candidate is then compared line by line with the group's earliest file, so
a fingerprint collision can never report a false redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodscope.functions.expressions import lookup_join
from periodscope.session import shared_dir

# Column layout of a delivered file, in header order.
ENTRY_FILE_COLUMNS = (
    "participant_id",
    "name",
    "sex",
    "age",
    "height_cm",
    "weight_kg",
    "team",
    "code",
    "edition",
    "year",
    "season",
    "city",
    "category",
    "event",
    "outcome",
)
ENTRY_FILE_HEADER = ",".join(ENTRY_FILE_COLUMNS)

INTEGER_COLUMNS = {"participant_id": "bigint", "age": "int", "year": "int"}
DECIMAL_COLUMNS = ("height_cm", "weight_kg")

# One RFC 4180 field: a quoted run with doubled inner quotes, or a run free of quotes and commas.
FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
# A whole line made of such fields, any number of them.
LINE_GRAMMAR = "^" + FIELD + "(?:," + FIELD + ")*+\\z"
# Each field in turn: it starts at the line start or right after a comma.
FIELD_SPLIT = r'(?<=^|,)("(?:[^"]|"")*+"|[^",]*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
NULL_MARK = "NA"


def _line_text() -> Column:
    """Line text without one trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r\\z", "")


def _is_data_line() -> Column:
    """Whether a line follows its file's header; a header of another layout stops the job.  Its names may be quoted."""
    header = F.ltrim(_line_text(), F.lit("\ufeff"))
    names = F.array_join(F.transform(F.regexp_extract_all(header, F.lit(FIELD_SPLIT), 1), _unquote), ",")
    message = F.concat(F.lit("unexpected header in "), F.coalesce("file_name", F.lit("a file without a name")), F.lit(": "), header)
    return (
        F.when(F.col("line_no") > 1, True)
        .when((F.col("line_no") == 1) & (names != ENTRY_FILE_HEADER), F.raise_error(message).cast("boolean"))
        .otherwise(False)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    value = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != F.lit(NULL_MARK), value)


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def check_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field values and the first rule they fail (NULL when valid).

    The costly expressions (the grammar match, the split, the unquoting)
    run once per line; the checks only index into the resulting array.
    """
    data = lines.where(_is_data_line()).withColumn("text", _line_text()).where(F.col("text") != "")
    split = data.withColumn("grammar_ok", F.col("text").rlike(LINE_GRAMMAR)).withColumn(
        "quotes", _quote_count(F.col("text"))
    )
    fields = F.when(
        F.col("grammar_ok"), F.transform(F.regexp_extract_all(F.col("text"), F.lit(FIELD_SPLIT), 1), _unquote)
    )
    # Exploding a one-element array yields the same single row, but as a generator output:
    # filters on the checks below then stay above it instead of being pushed down with
    # the split inlined into every reference.
    split = split.select("*", F.explode(F.array(fields)).alias("vals"))
    value = {name: F.col("vals")[i] for i, name in enumerate(ENTRY_FILE_COLUMNS)}
    reason = F.when(F.pmod(F.col("quotes"), F.lit(2)) == 1, F.lit("unclosed quote")).when(
        ~F.col("grammar_ok"), F.lit("misplaced quote")
    ).when(F.size("vals") != len(ENTRY_FILE_COLUMNS), F.lit("wrong number of fields"))
    for name, type_name in INTEGER_COLUMNS.items():
        v = value[name]
        reason = reason.when(
            v.isNotNull() & (~v.rlike(INTEGER_TEXT) | v.try_cast(type_name).isNull()), F.lit(f"{name} is not an integer")
        )
    for name in DECIMAL_COLUMNS:
        v = value[name]
        reason = reason.when(v.isNotNull() & ~v.rlike(DECIMAL_TEXT), F.lit(f"{name} is not a number"))
    return split.withColumn("reason", reason)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed entry rows and quarantined lines from the output of ``check_lines``."""
    good = checked.where(F.col("reason").isNull())
    typed = []
    for i, name in enumerate(ENTRY_FILE_COLUMNS):
        v = F.col("vals")[i]
        if name in INTEGER_COLUMNS:
            v = v.cast(INTEGER_COLUMNS[name])
        elif name in DECIMAL_COLUMNS:
            v = v.cast("double")
        typed.append(v.alias(name))
    parsed = good.select(*typed, "file_name", F.col("line_no").cast("bigint").alias("line_no"), "received_at")
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line", "received_at", "reason"
    )
    return parsed, quarantined


def parse_entry_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (parsed entry rows, quarantined lines).

    Parsed rows carry the fifteen layout columns typed as in ``entries``
    plus ``file_name``, ``line_no`` and ``received_at``.  Quarantined lines
    carry ``file_name``, ``line_no``, the stored ``line``, ``received_at``
    and ``reason``.  Every data line lands in exactly one of the two.  To
    write both outputs from one parse, persist ``check_lines(lines)`` and
    pass it to ``split_checked``.
    """
    return split_checked(check_lines(lines))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, delivery time and an order-aware content fingerprint."""
    h64 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h32 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("received_at"),
        F.sum(h64).alias("fp64"),
        F.sum(h32).alias("fp32"),
    )


def _earliest_per_group(files: DataFrame) -> DataFrame:
    w = Window.partitionBy("lines", "fp64", "fp32").orderBy(F.col("received_at").asc(), F.col("file_name").asc())
    return files.withColumn("original_file", F.first("file_name").over(w))


def _verified(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (file_name, original_file) whose lines are equal at every line number.

    Only the lines of candidate files and of their originals are moved.
    """
    member = lookup_join(
        lines.select(F.col("file_name").alias("name"), "line_no", "line"), pairs.drop("lines"), "name", "file_name", "inner"
    )
    originals = pairs.select(F.col("original_file").alias("wanted")).distinct()
    origin = lookup_join(
        lines.select(F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("original_line")),
        originals, "original_file", "wanted", "left_semi",
    )
    matched = (
        member.join(origin, ["original_file", "line_no"], "inner")
        .where(F.col("line").eqNullSafe(F.col("original_line")))
        .groupBy("file_name", "original_file")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return pairs.join(matched, ["file_name", "original_file"], "left").where(F.col("matched") == F.col("lines"))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files repeating an earlier delivery: file_name, original_file and number of lines.

    The table of files is checkpointed, so the lines are read once for the fingerprints and once more on
    each side of the comparison.
    """
    shared_dir(lines.sparkSession)
    files = file_fingerprints(lines).checkpoint()
    found = None
    remaining = files
    while True:
        ranked = _earliest_per_group(remaining)
        pairs = ranked.where(F.col("file_name") != F.col("original_file")).select(
            "file_name", "original_file", "lines"
        ).checkpoint()
        ok = _verified(lines, pairs).select("file_name", "original_file", "lines").checkpoint()
        found = ok if found is None else found.unionByName(ok)
        # Candidates that failed the line check collided with the fingerprint of their group;
        # they are regrouped among themselves, so their own earliest file becomes the origin.
        failed = pairs.join(ok, ["file_name"], "left_anti").select("file_name")
        if failed.limit(1).count() == 0:
            break
        remaining = files.join(failed, "file_name", "left_semi")
    return found.select("file_name", "original_file", F.col("lines").cast("bigint").alias("lines"))
