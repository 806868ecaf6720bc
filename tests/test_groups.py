"""Connected groups against a brute-force union-find on rows the test builds."""

import datetime as dt

from riskscope.operators import graph
from riskscope.operators.graph import co_reported_groups


def brute_force_groups(subject_ids, memberships):
    parent = {s: s for s in subject_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_case = {}
    for case, subj in memberships:
        if subj in parent:
            by_case.setdefault(case, []).append(subj)
    for members in by_case.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for s in subject_ids:
        comp.setdefault(find(s), []).append(s)
    out = {}
    for members in comp.values():
        for s in members:
            out[s] = (min(members), len(members))
    return out


def test_groups_match_union_find(spark):
    subjects = list(range(1, 41))
    # A long chain 1-2-...-12 through distinct cases, a hub case with 5 people, repeats,
    # reports naming an unknown subject (99) and isolated subjects.
    memberships = [(100 + i, i) for i in range(1, 12)] + [(100 + i, i + 1) for i in range(1, 12)]
    memberships += [(500, s) for s in (20, 25, 30, 35, 40)] + [(500, 20), (501, 99), (501, 15)]
    memberships += [(600, 13), (600, 13)]
    ts = dt.datetime(2020, 1, 1)
    subj_df = spark.createDataFrame([(s,) for s in subjects], "subject_id long")
    rep_df = spark.createDataFrame([(i, s, c, ts, ts) for i, (c, s) in enumerate(memberships)],
                                   "report_id long, subject_id long, case_id long, "
                                   "reported_at timestamp_ntz, loaded_at timestamp_ntz")
    got = {r.subject_id: (r.group_id, r.group_size)
           for r in co_reported_groups(subj_df, rep_df).collect()}
    assert got == brute_force_groups(subjects, memberships)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    from riskscope.operators import graph
    rounds = []
    one_round = graph._round
    monkeypatch.setattr(graph, "_round", lambda links: rounds.append(1) or one_round(links))
    chain = [1, *range(300, 1, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = graph.linked_components(links).collect()
    assert {r.node for r in found} == set(chain) and {r.label for r in found} == {1}
    assert len(rounds) <= 15


def test_groups_on_tables(spark, tiny_dir):
    import duckdb

    from riskscope.plans.groups import co_reported_groups as job
    con = duckdb.connect()
    subjects = [r[0] for r in con.execute(
        f"SELECT subject_id FROM '{tiny_dir}/subjects.parquet'").fetchall()]
    memberships = con.execute(
        f"SELECT case_id, subject_id FROM '{tiny_dir}/reports.parquet'").fetchall()
    got = {r.subject_id: (r.group_id, r.group_size) for r in job(spark, tiny_dir).collect()}
    assert got == brute_force_groups(subjects, memberships)


def test_copies_for_hot_nodes_are_not_broadcast(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 1)], "child long, parent long")
    graph._spread_join(links, "child", graph._lowest_parent(links)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
