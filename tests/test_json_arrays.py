"""JSON array files read in byte ranges of any size. All files are made up for the tests."""

import json
import random

import pytest

from revlens.sources.json_arrays import read_json_arrays


def made_up(draw, depth=0):
    texts = ["", "a, b", "]", '"[', "\\", "\\\\\",", "é漢", "x" * 40, "{,}"]
    kind = draw.randrange(7 if depth < 3 else 4)
    if kind < 4:
        return [draw.choice(texts), draw.randrange(-99, 99), None, 1.5][kind]
    inner = [made_up(draw, depth + 1) for _ in range(draw.randrange(4))]
    return inner if kind == 4 else {f"{draw.choice(texts)}{i}": value for i, value in enumerate(inner)}


BROKEN = {"object": '{"a": [1, 2]}', "open": "[1, 2", "twice": "[1], [2]", "trailing": "[1, 2] x", "comma": "[1, 2,]", "blank": "",
          "scalar": "5", "gap": "[1,, 2]", "nan": "[NaN]", "closed": "[1, 2]]", "mixed": '[{"a": 1], 2}', "nothing": "[,]"}


@pytest.mark.parametrize("range_bytes", [64, 1000, 1 << 27])
def test_elements_do_not_depend_on_the_byte_ranges(spark, tmp_path, range_bytes):
    draw = random.Random(7)
    arrays = {"plain": [made_up(draw) for _ in range(60)], "lines": [made_up(draw) for _ in range(60)], "none": [], "one": [[]]}
    arrays["ascii"] = arrays["plain"]
    for name, values in arrays.items():
        text = json.dumps(values, indent=3 if name == "lines" else None, ensure_ascii=name == "ascii")
        (tmp_path / f"{name}.json").write_text(f" {text}\n", encoding="utf-8")
    for name, text in BROKEN.items():
        (tmp_path / f"{name}.json").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "16")
    try:
        elements, failed = read_json_arrays(spark, str(tmp_path))
        found = {(r.source, r.element_no): json.loads(r.record_json) for r in elements.collect()}
        assert found == {(name, i): value for name, values in arrays.items() for i, value in enumerate(values)}
        assert sorted(r.source for r in failed.collect()) == sorted(BROKEN)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
