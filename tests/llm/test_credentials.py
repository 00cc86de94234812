"""All secrets here are made up for the tests."""

import hashlib
import random
import re

from tests.llm.helpers import documents
from vellum.llm.credentials import scanned

KNOWN = [
    ("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def test_known_shapes_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["token", "=", ": ", '"', "PassWord", "api_key", "apikey", "AKIA", "AKIAABCDEFGH1234", "deadbeef" * 4, "é",
             "👩", " ", "\n", "abcd1234", "Z", "secret=", "'", "0123456789abcdef"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    got = {r.doc_id: r for r in scanned(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        found = [(m.start(), place, m.end(), kind) for place, (kind, pattern, group, least) in enumerate(KNOWN)
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert got[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (got[k].n_assign, got[k].n_access, got[k].n_hex) == tuple(
            sum(f[3] == kind for f in found) for kind, *_ in KNOWN)


def test_random_tokens_are_told_from_ordinary_ones(spark):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=rng.choice([24, 32, 40]))) for _ in range(200)]
    plain = [f"chapter-{k}/introduction-to-the-subject_{k}" for k in range(200)] + ["1" * 30, "Donaudampfschifffahrtsgesellschaft"]
    found = {r.doc_id: r.spans for r in scanned(documents(spark, [f"see {t}." for t in keys + plain])).collect()}
    caught = [k for k in range(200) if found[k] == f"random:4:{4 + len(keys[k])}"]
    assert len(caught) >= 170
    assert sum(found[k] != "" for k in range(200, len(found))) <= 0.05 * len(caught)


def test_upper_case_and_grouped_keys_are_found(spark):
    rng = random.Random(8)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    upper, wide = "0123456789ABCDEF", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ([key(upper, 32) for _ in range(150)] + [key(wide, 32) for _ in range(150)]
            + ["-".join(key(wide, 5) for _ in range(5)) for _ in range(150)])
    found = {r.doc_id: r.spans for r in scanned(documents(spark, [f"see {k}." for k in keys])).collect()}
    for first in (0, 150, 300):
        assert sum(found[k] == f"random:4:{4 + len(keys[k])}" for k in range(first, first + 150)) >= 135
