"""Near-duplicate detection never auto-broadcasts based on file size. The texts are synthetic."""

from hourloom import session
from hourloom.llm.jaccard import drop_near_duplicates
from tests.support import make_df, get_physical_plan, collect_tuples


def test_plans_contain_no_broadcast_exchange(spark, monkeypatch):
    plans, original_stored = [], session._stored

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_stored(df, *args)

    monkeypatch.setattr(session, "_stored", capture_plan)
    text = " ".join(f"word{i}" for i in range(100))
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, text), (2, f"{text} more"), (3, "other")],
    )
    assert collect_tuples(drop_near_duplicates(docs_df), "doc_id") == [(1,), (3,)]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
