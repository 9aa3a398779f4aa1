"""Blocking chains against a walk of each chain, on made-up sessions."""

from fleethealth.operators.sessions import session_blocking_chains


def walk(blockers, sid):
    seen, cur, depth = {sid}, blockers[sid], 1
    while True:
        if cur not in blockers or blockers[cur] is None:
            return cur, depth, False
        if cur in seen:
            return None, None, True
        seen.add(cur)
        cur, depth = blockers[cur], depth + 1


def test_chains_cycles_and_absent_blockers(spark):
    # Made-up sessions of one instance: a chain 5->4->3->2->1 (1 not blocked),
    # a cycle 10->11->12->10, a tail 13->10 into it, a self-block 20->20,
    # a blocker 99 absent from the rows, and a long chain 100..140.
    blockers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 10: 11, 11: 12, 12: 10, 13: 10, 20: 20, 30: 99}
    for s in range(101, 141):
        blockers[s] = s - 1
    blockers[100] = None
    rows = [("s1", "DB", 1, sid, b) for sid, b in blockers.items()]
    rows += [("s1", "DB", 2, sid, b) for sid, b in [(1, 2), (2, None)]]
    df = spark.createDataFrame(
        rows, "snapshot_id string, db string, inst_id bigint, sid bigint, blocking_session bigint")
    got = {(r.inst_id, r.sid): (r.root_sid, r.depth, r.in_cycle)
           for r in session_blocking_chains(df).collect()}
    want = {(1, s): walk(blockers, s) for s, b in blockers.items() if b is not None}
    want[(2, 1)] = (2, 1, False)
    assert got == want
