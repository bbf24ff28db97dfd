"""Line rules against a plain-Python model of the same rules, on generated lines.

The model splits like Java's ``String.split`` (trailing empty pieces removed;
a string of only separators gives no pieces) and parses numbers field by field.
Lines are built from pools of good and bad tokens, so most rule branches occur.
"""

from __future__ import annotations

import random
import re

from trainyard.sources import text_readers as T

DECIMAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def java_split(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    return text.strip("".join(chr(c) for c in range(33)))


def is_int(text: str, bits: int) -> bool:
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return False
    return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def is_double(text: str) -> bool:
    return DECIMAL.fullmatch(java_trim(text)) is not None


def rating_ok(line: str, sep: str) -> bool:
    f = java_split(line, sep)
    return (len(f) >= 4 and is_int(f[0], 32) and is_int(f[1], 32) and is_double(f[2])
            and is_int(f[3], 64))


def dense_ok(line: str) -> bool:
    pieces = java_split(line, ",")
    if len(pieces) < 2 or not is_double(pieces[0]) or pieces[1] == "":
        return False
    # a features part of only spaces splits into no pieces: zero features
    return all(is_double(t) for t in java_split(pieces[1], " "))


INTS = ["1", "007", "-5", "+3", "2147483647", "2147483648", "-2147483648", "12.0", "", " 1",
        "1 ", "a", "1\r", '"1"', "+", "-"]
DOUBLES = ["3.5", "4", "+4", "-0.5", "NaN", "-NaN", "Infinity", "-Infinity", "1e3", "1.e3", ".5",
           "5.", " 3.5 ", "\t2", "abc", "", "3.5\r", "1e", "e1", ".", "+-1", "inf", "nan"]
LONGS = ["1608159321", "-13", "0", "9223372036854775807", "9223372036854775808", "17\r", "",
         " 17", "1.5", "+8"]


def _rating_lines(rng: random.Random, n: int):
    out = []
    for _ in range(n):
        sep = rng.choice(["::", ","])
        fields = [rng.choice(INTS), rng.choice(INTS), rng.choice(DOUBLES), rng.choice(LONGS)]
        fields = fields[:rng.choice([2, 3, 4, 4, 4, 4])]
        line = sep.join(fields) + rng.choice(["", "", sep, sep + sep, sep + "x", "\r", ":", ","])
        out.append((sep, line))
    out += [("::", ""), ("::", "::::::"), (",", ",,,,"), (",", "1,2,3,4,,,")]
    return out


def test_rating_rules_match_model(spark):
    rng = random.Random(20)
    cases = _rating_lines(rng, 2000)
    rows = [(i, "x-1m" if sep == "::" else "x", "ratings.dat" if sep == "::" else "ratings.csv",
             line) for i, (sep, line) in enumerate(cases)]
    df = spark.createDataFrame(rows, "line_id bigint, dataset string, file string, line string")
    got = {r.line_id: r.valid for r in T.validate_rating_lines(df).collect()}
    bad = [(cases[i], got[i]) for i in range(len(cases)) if got[i] != rating_ok(cases[i][1], cases[i][0])]
    assert not bad, bad[:5]


def test_dense_rules_match_model(spark):
    rng = random.Random(21)
    lines = []
    for _ in range(1500):
        label = rng.choice(DOUBLES)
        feats = " ".join(rng.choice(DOUBLES[:12] + ["", "x"]) for _ in range(rng.randint(0, 4)))
        lines.append(label + rng.choice([",", ",", ", ", ""]) + feats
                     + rng.choice(["", "", " ", "  ", ",tail", ",", "\r", " \r"]))
    lines += ["", ",", "1,", "1,   ", "1, ", "label,features"]
    df = spark.createDataFrame([(i, "d", s) for i, s in enumerate(lines)],
                               "line_id bigint, dataset string, line string")
    got = {r.line_id: r.valid for r in T.validate_point_lines(df).collect()}
    bad = [(lines[i], got[i]) for i in range(len(lines)) if got[i] != dense_ok(lines[i])]
    assert not bad, bad[:5]


def libsvm_status(line: str) -> str:
    text = java_trim(line)
    if text == "" or text.startswith("#"):
        return "skipped"
    tokens = [t for t in java_split(text, " ") if t != ""]
    if not is_double(tokens[0]):
        return "invalid"
    prev = 0
    for tok in tokens[1:]:
        parts = java_split(tok, ":")
        if len(parts) < 2 or not is_int(parts[0], 32) or not is_double(parts[1]):
            return "invalid"
        idx = int(parts[0])
        if idx < 1 or idx <= prev:
            return "invalid"
        prev = idx
    return "valid"


def test_libsvm_rules_match_model(spark):
    rng = random.Random(22)
    pairs = ["1:2", "2:0.5", "3:1e2", "3:", ":5", "0:1", "2:1:9", "4:NaN", "x:1", "2::1", "7:-1",
             "2147483648:1", "5: 1", "#"]
    lines = []
    for _ in range(1500):
        body = rng.choice(["", " ", "  "]).join(rng.choice(pairs) for _ in range(rng.randint(0, 4)))
        lines.append(rng.choice(["", " ", "\t"]) + rng.choice(["1", "0", "-1", "+1", "x", "#c"])
                     + rng.choice([" ", "  "]) + body + rng.choice(["", " ", "\r", " # note"]))
    lines += ["", "   ", "# header", "1", "1 ", "0 1:1 1:2"]
    df = spark.createDataFrame([(i, "s", s) for i, s in enumerate(lines)],
                               "line_id bigint, dataset string, line string")
    got = {r.line_id: r.status for r in T.validate_libsvm_lines(df).collect()}
    bad = [(lines[i], got[i]) for i in range(len(lines)) if got[i] != libsvm_status(lines[i])]
    assert not bad, bad[:5]
