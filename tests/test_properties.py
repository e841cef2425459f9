"""Random small inputs checked against plain-Python brute force."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skirmish.functions.bands import BAND_TIERS
from skirmish.functions.concatenated_json import split_values
from skirmish.operators import form as fo

STATS = fo.STATS

row = st.tuples(
    st.integers(1, 6),            # match id
    st.sampled_from([100, 100, 200, 300, 5_000_000]),  # start time, with ties
    st.integers(1, 4),            # player
    st.integers(0, 20), st.integers(0, 20), st.integers(0, 20), st.integers(0, 900),
    st.booleans(), st.integers(0, 1))


def _brute_force(rows):
    prior, current = [], []
    for r in rows:
        mid, start, player = r[0], r[1], r[2]
        key = (start, mid)
        mine = [o for o in rows if o[2] == player]
        before = [o for o in mine if (o[1], o[0]) < key]
        upto = [o for o in mine if (o[1], o[0]) <= key]
        current.append((mid, player, start, *[sum(o[3 + i] for o in upto) / len(upto)
                                              for i in range(4)]))
        if before:
            prior.append((mid, player, start, *[sum(o[3 + i] for o in before) / len(before)
                                                for i in range(4)]))
    return sorted(prior), sorted(current)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([50, 3600, fo.WEEK]))
def test_form_matches_brute_force(spark, rows, chunk):
    rows = rows + rows[: len(rows) // 2]  # copies of whole rows, as repeated documents give
    df = spark.createDataFrame(rows, "match_id long, start_time long, account_id long, "
                                     "kills long, deaths long, assists long, gold_per_min long, "
                                     "radiant_win boolean, is_radiant int")
    want_prior, want_current = _brute_force(rows)
    cols = ["match_id", "account_id", "start_time", *[f"{s}_avg" for s in STATS]]
    prior = sorted(tuple(r) for r in fo.prior_form(df, chunk_seconds=chunk).select(cols).collect())
    current = sorted(tuple(r) for r in fo.current_form(df, chunk_seconds=chunk)
                     .select(cols).collect())
    assert prior == want_prior
    assert current == want_current
    lag = sorted((tuple(r) for r in fo.previous_stats(df, chunk_seconds=chunk).collect()), key=str)
    assert lag == _brute_force_lag(rows)


def _brute_force_lag(rows):
    out = []
    for player in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == player),
                      key=lambda r: (r[1], r[0], r[3], r[4], r[5], r[6], r[7], r[8]))
        prev = None
        for r in mine:
            out.append((*r, *(prev[3:7] if prev else (None,) * 4)))
            prev = r
    return sorted(out, key=str)


text = st.text(alphabet=st.sampled_from(list('ab{}[]"\\:, é\n')), max_size=12)
doc = st.fixed_dictionaries({"match_id": st.integers(0, 10 ** 12), "t": text,
                             "players": st.lists(st.fixed_dictionaries({"n": text}), max_size=3)})


@settings(max_examples=200, deadline=None)
@given(st.lists(doc, max_size=6), st.booleans(), st.sampled_from(["", " ", "\n"]))
def test_splitter_returns_every_document(docs, ascii_only, sep):
    content = sep.join(json.dumps(d, ensure_ascii=ascii_only) for d in docs)
    values, tail = split_values(content)
    assert tail is None
    assert [json.loads(v) for _, v in values] == docs
    if docs:
        cut = content[:-1]
        values, tail = split_values(cut)
        assert len(values) == len(docs) - 1 and tail is not None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(4000, 10000), st.none()), min_size=1, max_size=200))
def test_band_columns_follow_the_tiers(spark, ratings):
    from pyspark.sql import functions as F

    from skirmish.functions.bands import band_from, band_name, band_to

    def expected(r):
        for lo, hi, width in BAND_TIERS:
            if r is not None and lo <= r < hi:
                f = lo + (r - lo) // width * width
                return f, f + width, f"from{f}to{f + width}"
        return None, None, None

    df = spark.createDataFrame([(i, r) for i, r in enumerate(ratings)], "i int, r int")
    got = df.select("i", band_from(F.col("r")).alias("f"), band_to(F.col("r")).alias("t"))
    got = got.select("i", "f", "t", band_name(F.col("f"), F.col("t")).alias("n")).orderBy("i")
    for r, g in zip(ratings, got.collect()):
        f, t, n = expected(r)
        assert (g.f, g.t) == (f, t) and (g.n == n if f is not None else True)
