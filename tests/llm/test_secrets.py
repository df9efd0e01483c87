"""Secret scans of made-up texts. No credential in this file is real."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

from pollwise.llm.secret_scan import CLASSES, WINDOW, find_secrets, mask_secrets, random_part, scan_secrets

FORMS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def test_known_forms_equal_their_patterns():
    rng = random.Random(5)
    bits = ["password", "PASSWD", "Secret", "token", "api_key", "APIkey", "=", ": ", '"', "'", " ", "é🙂", "\n", "AKIA", "ABCDEFGH2345", "AKIA" + "Q7" * 8, "0a1b2c3d" * 4, "0a1b2c3d", "hunter2hunter2", "x.y-z_/+=", "ſecret=", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        expected = {(*m.span(), kind) for kind, (form, group, least) in FORMS.items() for m in re.finditer(form, text) if len(m[group]) >= least}
        assert {x for x in find_secrets(text) if x[2] != "entropy"} == expected, text


def test_window_entropy_equals_a_full_count():
    rng = random.Random(6)
    for _ in range(300):
        token = "".join(rng.choices(rng.choice(["ab12", "abcdef0123456789", "abcXYZ0123456789+/_-qrstuvw"]), k=rng.randrange(WINDOW, 60))).encode()
        limit = next(bits for form, bits in CLASSES if form.fullmatch(token))
        windows = []
        for i in range(len(token) - WINDOW + 1):
            counts = Counter(token[i : i + WINDOW]).values()
            if -sum(n / WINDOW * log2(n / WINDOW) for n in counts) >= limit + 1e-9:
                windows.append(i)
        found = random_part(token)
        assert (found is not None) == bool(windows) or abs(limit) < 9
        if windows and found:
            assert found[0] <= windows[0] and found[1] >= windows[-1] + WINDOW


def test_random_strings_and_allowed_ones():
    key = "q8Zr2LmX0vT5yKd3Wc7NbJ4h"  # made up
    assert find_secrets(f"see {key} there") == [(4, 4 + len(key), "entropy")]
    assert find_secrets("id 3f2b8c1e-9d4a-4c7b-8e21-5a6f7b8c9d0e") == []
    assert find_secrets(f"EXAMPLE{key}") == []
    assert find_secrets("a plain-sentence_with/some-long_words/only") == []


def test_urls_and_paths_are_no_secrets():
    plain = [
        "https://shop.site.org/products/item-48213/blue-winter-jacket-xl",
        "https://news.site.org/2024/05/13/city-council-votes-on-new-budget-4521",
        "/usr/local/lib/python3/site-packages/some_package/data_files_v2/Readme",
        "see docs/2024-report_final_version2_with-appendix/Chapter-12",
        "order_status_changed_2024_03_11_backup_table_name",
    ]
    assert [find_secrets(text) for text in plain] == [[]] * len(plain)
    key = "q8Zr2LmX0vT5yKd3Wc7NbJ4h"  # made up
    found = find_secrets(f"https://site.org/download/{key}/file-name")
    assert len(found) == 1 and found[0][0] <= 26 + len(key) - WINDOW and found[0][1] >= 26 + WINDOW
    rng = random.Random(8)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(signs, k=40)) for _ in range(500)]  # made-up keys
    assert sum(bool(find_secrets(k)) for k in keys) > 490


def test_odd_rows_and_masks(spark, odd_docs):
    found = scan_secrets(odd_docs).collect()
    assert len(found) == odd_docs.count() and [r.doc_id for r in found if r.spans] == [7]
    assert scan_secrets(odd_docs.limit(0)).collect() == []
    texts = spark.createDataFrame([("é token=abcdefgh1 end",), (None,), ("clean",)], "text string")
    assert [r[0] for r in texts.select(mask_secrets(texts.text)).collect()] == ["é <secret> end", None, "clean"]
