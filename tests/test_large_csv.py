"""A file read in blocks gives the lines of a plain parser. All rows are made up for the tests."""

import random
import uuid

import pytest

from timeledger.session import checkpoint_root
from timeledger.sources.csv import LINE_COLUMNS, RejectedFile, bound_columns, records
from timeledger.sources.large_csv import land_large_file

NAMES = ("project_name", "description", "client_name")


def land(spark, tmp_path, text, block_bytes):
    path = tmp_path / f"{uuid.uuid4().hex}.csv"
    path.write_bytes(text.encode())
    return land_large_file(spark, f"file://{path}", "project", 7, f"{checkpoint_root(spark)}/tests/large-{uuid.uuid4().hex}", block_bytes=block_bytes)


def plain(text):
    rows = records(text)
    names = bound_columns(next(rows), "project")
    lines = []
    for r in rows:
        line = {n: v or None for n, v in zip(names, r)}
        line["extra_field"] = ",".join(r[len(names) :]) if len(r) > len(names) else None
        lines.append(tuple(line.get(c) for c in LINE_COLUMNS))
    return lines


def field(rng):
    value = "".join(rng.choices('ab,"\n\r é', weights=[6, 6, 1, 2, 3, 1, 2, 1], k=rng.choice([0, 1, 3, 20, 90])))
    if rng.random() < 0.6 or any(c in value for c in ',"\n\r'):
        return '"' + value.replace('"', '""') + '"' + rng.choice(["", "", "", 'x"y'])
    return value


@pytest.mark.parametrize("seed, block_bytes", [(1, 40), (2, 100), (3, 333), (4, 1 << 20)])
def test_line_breaks_in_quotes_at_any_block_edge(spark, tmp_path, seed, block_bytes):
    rng = random.Random(seed)
    lines = [",".join(NAMES)] + [",".join(field(rng) for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))) for _ in range(60)]
    lines.insert(30, lines[0])  # equal to the header, but a line
    text = "".join(line + rng.choice(["\n", "\r\n", "\n\n", "\n  \n"]) for line in lines)
    found = land(spark, tmp_path, text, block_bytes).collect()
    assert sorted((tuple(r[c] for c in LINE_COLUMNS) for r in found), key=str) == sorted(plain(text), key=str)
    assert len({r.line_id for r in found}) == len(found)


def test_a_header_over_several_blocks(spark, tmp_path):
    text = 'project_name,"\n\n\n\n\n\n\n\n\n\nclient_name"\nP,"C\nD"'
    assert [(r.project_name, r.client_name) for r in land(spark, tmp_path, text, 4).collect()] == [("P", "C\nD")]


@pytest.mark.parametrize("text, reason", [
    ('project_name\n"1"x\n"open\nb\nc\nd\n', "unclosed quote"), ("", "no header"), ("\n \n", "no header"), ("project_name,what\na,b\n", "unknown column"),
])
def test_rejected_files(spark, tmp_path, text, reason):
    with pytest.raises(RejectedFile, match=reason):
        land(spark, tmp_path, text, 8)


