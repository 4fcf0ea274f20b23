import pytest
from ratelock.mart import tables
from ratelock.plans import events
from tests.made_up import make_lock_event, make_mark
from tests.support import index_rows_by_key


def test_relock_chains_have_no_depth_limit_and_flag_cycles(spark, deliver):
    parents = {f"deep{n}": f"deep{n - 1}" for n in range(1, 301)}
    parents |= {"own": "own", "a": "b", "b": "c", "c": "a", "tail": "a"}
    lock_events = [
        make_lock_event(lock_id, lock_id, "2026-06-01 10:00:00", prior_lock_id=parent)
        for lock_id, parent in parents.items()
    ]
    chains = index_rows_by_key(
        events.relock_chains(spark, deliver(lock_events=lock_events).folder), "lock_id"
    )
    assert {lock_id for lock_id, row in chains.items() if row.in_loop} == {
        "own",
        "a",
        "b",
        "c",
        "tail",
    }
    assert [
        (chains[f"deep{n}"].chain_id, chains[f"deep{n}"].relock_depth)
        for n in range(1, 301)
    ] == [("deep0", n) for n in range(1, 301)]
