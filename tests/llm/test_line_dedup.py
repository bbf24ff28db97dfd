"""Line removal against a comparison of every line with all that came before."""

from __future__ import annotations

import random
import uuid

from trainyard.llm.line_dedup import drop_repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def altered(r: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = r.randrange(len(line))
        line = line[:at] + r.choice(["", "q", "zz"[:1] + line[at]]) + line[at + 1:]
    return line


def test_groups_of_near_copies_lose_the_same_lines_as_in_a_full_comparison(spark, tmp_path):
    r = random.Random(6)
    bases = ["".join(r.choice("abcdefgh  ") for _ in range(r.randint(34, 60))) for _ in range(12)]
    bases[1] = altered(r, bases[0], 4)  # further from the first than the limit, near to what lies between
    rows = [(i, "\n".join([altered(r, bases[0] if r.random() < 0.5 else r.choice(bases), r.randint(0, 3)), "short line", "--"]))
            for i in range(150)]
    rows += [(200, None), (201, ""), (None, bases[3]), (5, rows[5][1])]
    # Columns of the table may be called what the search calls its own.
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, _id int, _gone int, _text_hash int")
    seen: list[str] = []
    expected = []
    for i, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        kept = []
        for line in (text or "").split("\n"):
            near = len(line) >= 30 and any(len(s) >= 30 and distance(s, line) <= 2 for s in seen)
            if not (near or (line in seen and len(line) > 5)):
                kept.append(line)
            seen.append(line)
        expected += [(i, None if text is None else "\n".join(kept), 1, 2, 3)] * rows.count((i, text))
    found = drop_repeated_lines(docs, str(tmp_path / uuid.uuid4().hex)).drop("lines_removed")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
