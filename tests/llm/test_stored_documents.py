"""Jobs over the stored documents, compared column by column with plain Python over the same texts."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.mixing import source_mix_job
from ledgerlake.llm.pii import personal_data_job
from ledgerlake.llm.secrets import secrets_job
from ledgerlake.llm.sharding import shuffled_shards_job
from tests.conftest import data_root


def digits(match):
    return re.sub("[^0-9]", "", match[0])


def passes_luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return str(data_root() / request.param)


def documents(spark, tables):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]


@pytest.mark.parametrize("job, kinds", [(secrets_job, SECRETS), (personal_data_job, PERSONAL)], ids=["secrets", "personal"])
def test_spans(spark, tables, job, kinds):
    want = []
    for doc_id, text, _ in documents(spark, tables):
        found = [(*m.span(), rank, kind) for rank, (kind, (pattern, accept)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if accept(m)]
        listed = [f"{kind}:{start}:{end}" for start, end, _, kind in sorted(found, key=lambda s: (s[0], s[2]))]
        count = Counter(kind for *_, kind in found)
        want.append((doc_id, *[count[kind] for kind in kinds], hashlib.sha256(",".join(listed).encode()).hexdigest(), listed))
    got = job(spark, tables).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(row[:-1] for row in want)
    assert any(row[-1] for row in want)
    spans = defaultdict(set)
    for r in got:
        spans[r.doc_id] |= set(r.spans.split(","))
    assert all(set(row[-1]) <= spans[row[0]] for row in want)


def test_shards(spark, tables):
    rows, places = shuffled_shards_job(spark, tables).collect(), defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in documents(spark, tables)]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    assert set(places) == set(range(8)) and all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in rows}) == len({r.doc_id for r in rows})


def test_mix_targets(spark, tables):
    rows = documents(spark, tables)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += words(text)
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left = {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in weights if s not in targets and left * weights[s] / open_weight > 3 * sizes[s]]
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left = sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * w / open_weight for s, w in weights.items() if s not in targets}

    got, taken, largest = source_mix_job(spark, tables).collect(), Counter(), Counter()
    source_of = {doc_id: source for doc_id, _, source in rows}
    assert Counter((r.doc_id, r.size) for r in got) == Counter((doc_id, words(text)) for doc_id, text, _ in rows)
    unique = Counter(doc_id for doc_id, *_ in rows)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        if unique[r.doc_id] == 1:
            source = source_of[r.doc_id]
            assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
            largest[source] = max(largest[source], r.size)
        taken[r.target] += r.taken
    assert sum(taken.values()) == pytest.approx(sum(targets.values()), abs=sum(largest.values()) + 1)
