"""Line-level parsing rules for the three text formats, as Spark column expressions.

Every rule is a regular expression plus ``try_cast``, evaluated per line inside
generated code; no line goes through Python. Each parser returns a struct with
``valid``, ``reason`` (null when valid) and the typed fields, so one pass can
feed a strict reader (fail on the first bad line), a validator, a profile and a
quarantining ingest alike.

Number grammar (the decimal subset of Java's ``Double.parseDouble``): optional
sign, digits with an optional fraction or a bare fraction, optional exponent,
or the words ``NaN`` / ``Infinity``; characters up to U+0020 may surround it.
Integers are optional sign plus digits with nothing around them, in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchors are \A and \z: Java's "$" would also match before a final line break,
# letting "12\r" pass as an integer.
NUMBER_RE = r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
INTEGER_RE = r"\A[+-]?[0-9]+\z"
EDGE_SPACE_RE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

RATINGS_DAT = "ratings.dat"
RATINGS_CSV = "ratings.csv"


def parse_number(text: Column) -> Column:
    """Decimal text to double; null when the text is not a number."""
    return F.when(text.rlike(NUMBER_RE),
                  F.regexp_replace(text, EDGE_SPACE_RE, "").try_cast("double"))


def parse_int(text: Column) -> Column:
    """Signed 32-bit decimal integer; null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Signed 64-bit decimal integer; null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


# ---------------------------------------------------------------- rating lines

def chosen_rating_file(dataset: Column) -> Column:
    """The file a dataset's reader takes: ``ratings.dat`` when the name contains
    '1m' (case-sensitive, so 'cinema-10m' and 'Cinema-1M-eu' read CSV), else
    ``ratings.csv``."""
    return F.when(F.instr(dataset, "1m") > 0, F.lit(RATINGS_DAT)).otherwise(F.lit(RATINGS_CSV))


def rating_separator(file: Column) -> Column:
    """'::' for ratings.dat, ',' for any other file."""
    return F.when(file == RATINGS_DAT, F.lit("::")).otherwise(F.lit(","))


def parse_rating_line(line: Column, file: Column) -> Column:
    """``user<sep>item<sep>rating<sep>ts`` with '::' for ratings.dat and ',' otherwise.

    Trailing empty fields are dropped and fields after the fourth ignored; since
    the timestamp must be non-empty, this equals "at least four fields and the
    first four valid" on the raw split. Ids and timestamp allow no white space
    (a trailing carriage return fails); the rating may carry surrounding space.
    """
    fields = F.when(file == RATINGS_DAT, F.split(line, "::", -1)).otherwise(F.split(line, ",", -1))
    f0, f1, f2, f3 = (F.get(fields, i) for i in range(4))
    user, item, ts = parse_int(f0), parse_int(f1), parse_long(f3)
    rating = parse_number(f2)
    reason = (F.when(line == "", F.lit("blank line"))
              .when(F.size(fields) < 4, F.lit("fewer than four fields"))
              .when(user.isNull(), F.lit("bad user id"))
              .when(item.isNull(), F.lit("bad item id"))
              .when(rating.isNull(), F.lit("bad rating"))
              .when(ts.isNull(), F.lit("bad timestamp")))
    return F.struct(reason.isNull().alias("valid"), reason.alias("reason"),
                    user.alias("user_id"), item.alias("item_id"),
                    rating.alias("rating"), ts.alias("ts"))


# ---------------------------------------------------------- dense point lines

def parse_dense_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add struct column ``p`` parsing ``label,f1 f2 … fd``: label before the first
    comma, features up to any second comma (later text ignored), split on single
    spaces.

    Trailing spaces are dropped (Java's split drops trailing empty pieces); a
    leading or doubled space leaves an empty piece, which is not a number. A
    features part of only spaces gives zero features. Tokens are split in one
    projection and parsed in the next, so each is parsed once.
    """
    pieces = F.split(F.col(line), ",", -1)
    feat_text = F.get(pieces, 1)
    trimmed = F.regexp_replace(feat_text, r" +\z", "")
    s1 = df.select("*", F.size(pieces).alias("_np"), F.get(pieces, 0).alias("_lt"),
                   feat_text.alias("_ft"),
                   F.when(trimmed == "", F.array().cast("array<string>"))
                   .otherwise(F.split(trimmed, " ", -1)).alias("_tok"))
    s2 = s1.select("*", parse_number(F.col("_lt")).alias("_label"),
                   F.transform("_tok", lambda t: parse_number(t)).alias("_vals"))
    label, vals = F.col("_label"), F.col("_vals")
    reason = (F.when(F.col(line) == "", F.lit("blank line"))
              .when(F.col("_np") < 2, F.lit("no features part"))
              .when(label.isNull(), F.lit("bad label"))
              .when(F.col("_ft") == "", F.lit("empty features part"))
              .when(F.exists(vals, lambda v: v.isNull()), F.lit("bad feature value")))
    s3 = s2.select("*", reason.alias("_reason"))
    ok = F.col("_reason").isNull()
    p = F.struct(ok.alias("valid"), F.col("_reason").alias("reason"), label.alias("label"),
                 F.when(ok, vals).alias("features"), F.when(ok, F.size(vals)).alias("num_features"))
    return s3.select(*df.columns, p.alias("p"))


# -------------------------------------------------------------- LIBSVM lines

def parse_libsvm_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add struct column ``p`` parsing ``label i:v i:v …`` with one-based, strictly
    ascending indices.

    The line is trimmed (characters up to U+0020); an empty line or one starting
    with '#' is skipped. Tokens are split on spaces with empty tokens dropped;
    text after a second ':' in a token is ignored. ``p.status`` is 'skipped',
    'valid' or 'invalid'; indices come back zero-based.

    The work is staged over three projections so each token array is parsed
    once per line, however many pairs a line holds.
    """
    text = F.regexp_replace(F.col(line), EDGE_SPACE_RE, "")
    s1 = df.select("*", ((text == "") | text.startswith("#")).alias("_skip"),
                   F.filter(F.split(text, " ", -1), lambda t: t != "").alias("_tok"))
    tok = F.col("_tok")
    parts = F.transform(F.slice(tok, 2, F.greatest(F.size(tok) - 1, F.lit(0))),
                        lambda p: F.split(p, ":", -1))
    s2 = s1.select("*", parse_number(F.get(tok, 0)).alias("_label"),
                   F.transform(parts, lambda a: parse_int(F.get(a, 0))).alias("_idx"),
                   F.transform(parts, lambda a: parse_number(F.get(a, 1))).alias("_val"))
    idx, vals, label = F.col("_idx"), F.col("_val"), F.col("_label")
    ascending = idx == F.array_sort(F.array_distinct(idx))
    reason = (F.when(label.isNull(), F.lit("bad label"))
              .when(F.exists(idx, lambda i: i.isNull()), F.lit("bad index"))
              .when(F.exists(vals, lambda v: v.isNull()), F.lit("bad value"))
              .when(F.exists(idx, lambda i: i < 1), F.lit("index below 1"))
              .when(~ascending, F.lit("indices not ascending")))
    skipped = F.col("_skip")
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("valid")).otherwise(
        F.lit("invalid"))
    s3 = s2.select("*", status.alias("_status"), F.when(~skipped, reason).alias("_reason"))
    ok = F.col("_status") == "valid"
    p = F.struct(F.col("_status").alias("status"), F.col("_reason").alias("reason"),
                 F.when(ok, label).alias("label"),
                 F.when(ok, F.transform(idx, lambda i: i - 1)).alias("indices"),
                 F.when(ok, vals).alias("values"),
                 F.when(ok, F.array_max(idx)).alias("max_index"),
                 F.when(ok, F.size(idx)).alias("nnz"))
    return s3.select(*df.columns, p.alias("p"))
