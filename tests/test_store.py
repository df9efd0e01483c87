"""The compacted store, landed responses and compared listings. All rows and files are made up for the test."""

from __future__ import annotations

import hashlib
import json
import os

import pytest

from pollwise.operators.inventory import inventory_changes
from pollwise.plans.landing import land_responses
from pollwise.sources.inventory import list_trees, with_digests


def test_broken_responses_are_kept_with_their_text(spark, tmp_path):
    lines = ['{"value":["a"]}', '\t{"value":null} ', "{}", '{"other":{"x":[1]}}', "", " \t", '{"value":["a"', "<html>", "{'value':1}", "[1]", '{"a":1} x', " {}", '{"value":["a"', "null"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.txt").write_text("\n".join(lines) + "\r\nlast {\r", encoding="utf-8", newline="")

    def whole(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    found = {r.line: r.n_lines for r in land_responses(spark, str(tmp_path / "in"), str(tmp_path)).collect()}
    said = [line for line in [*lines, "last {"] if line.strip(" \t")]
    assert found == {line: said.count(line) for line in said if not whole(line)}
    landed = spark.read.parquet(f"{tmp_path}/responses")
    assert landed.count() + sum(found.values()) == len(said) and landed.where("value[0] = 'a'").count() == 1


def test_listings_differ_where_files_do(spark, tmp_path):
    for side in ("old", "new"):
        for name, text in {"a/b/same.txt": "x", "a/b/size.txt": side, "c/deep/er/f": "f", "top": "t", "gone.txt" if side == "old" else "d/came.txt": ""}.items():
            path = tmp_path / side / "r" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
        os.symlink(tmp_path / side / "r" / "top", tmp_path / side / "r" / "c" / "link")
        os.symlink(tmp_path / side / "r" / ("top" if side == "old" else "a"), tmp_path / side / "r" / "moved")
    (tmp_path / "new" / "r" / "swap").mkdir()
    (tmp_path / "old" / "r" / "swap").write_text("file")
    roots = spark.createDataFrame([("r",)], "root string")
    old, new = (with_digests(list_trees(roots, f"{tmp_path}/{side}"), f"{tmp_path}/{side}") for side in ("old", "new"))
    assert old.where("path = 'top'").first().digest == hashlib.sha256(b"t").hexdigest()
    found = {r.path: (r.change, r.is_dir, r.old_size, r.new_size) for r in inventory_changes(old, new).collect()}
    assert found == {
        "a": ("changed", True, None, None),
        "a/b": ("changed", True, None, None),
        "a/b/size.txt": ("changed", False, 3, 3),
        "gone.txt": ("removed", False, 0, None),
        "d": ("added", True, None, None),
        "d/came.txt": ("added", False, None, 0),
        "moved": ("changed", False, None, None),
        "swap": ("changed", True, 4, None),
    }
    back = {r.path: r.change for r in inventory_changes(new, old).collect()}
    assert back == {path: {"added": "removed", "removed": "added"}.get(change, change) for path, (change, *_) in found.items()}
