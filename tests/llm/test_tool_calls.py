from __future__ import annotations

from chainweave.llm.tool_calls import chat_lines

TOOLS = {"search": {"query": {"type": "string", "required": True}, "limit": {"type": "integer", "required": False}}}
SCHEMA = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string, line string"


def _lines(spark, *messages):
    """Chats made up for the tests."""
    rows = [(1, turn, role, text, calls, of, "extra") for turn, role, text, calls, of in messages]
    return chat_lines(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()


def test_calls_are_linked_checked_and_ordered(spark):
    got = _lines(
        spark,
        (0, "user", 'Say "hi"\n', None, None),
        (1, "assistant", None, [("b", "search", '{"query": "$a"}'), ("a", "search", '{"query":"x",  "limit": 3}')], None),
        (2, "tool", "found", None, "a"),
        (3, "assistant", "", [("c", "search", '{"limit": "3", "other": null}'), ("d", "nothing", "{}"), ("e", "search", "no json")], None),
        (4, "tool", "lost", None, "z"),
        (5, "assistant", "", [("f", "search", '{"query": "$g"}'), ("g", "search", '{"query": "$f"}'), (None, "search", '{"query": ""}')], None),
    )
    calls = {r.call_id: r for r in got if r.kind != "message"}
    assert calls["a"].line == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","result":"found"}'
    assert (calls["a"].depth, calls["b"].depth, calls["a"].problems, calls["b"].problems) == (0, 1, [], ["no result"])
    assert set(calls["c"].problems) == {"no result", "missing: query", "unexpected: other", "wrong type: limit"}
    assert "unknown tool" in calls["d"].problems and "arguments are no object" in calls["e"].problems
    assert (calls["z"].kind, calls["z"].problems) == ("result", ["no call"])
    assert "waits for itself" in calls["f"].problems and "waits for itself" in calls["g"].problems
    assert "no id" in calls[None].problems
    assert [r.line for r in got if r.turn == 0] == ['{"role":"user","text":"Say \\"hi\\"\\n"}']
    assert len(got) == 4 + 9


def test_repeated_rows_and_empty_table(spark):
    call = (0, "assistant", "", [("a", "search", '{"query": "x"}')], None)
    got = [r for r in _lines(spark, call, call, (1, "tool", "1", None, "a"), (1, "tool", "2", None, "a")) if r.kind == "call"]
    assert [r.problems for r in got] == [["several results"]]
    assert _lines(spark) == []


def test_an_id_used_again_keeps_every_call_and_result(spark):
    ask = lambda turn, query: (turn, "assistant", "", [("call_0", "search", f'{{"query": "{query}"}}')], None)
    got = _lines(
        spark, ask(1, "x"), (2, "tool", "one", None, "call_0"), ask(3, "lost"), ask(5, "$call_0"), (6, "tool", "two", None, "call_0"),
        ask(7, "p"), ask(7, "q"), (8, "tool", "three", None, "call_0"), (8, "tool", "four", None, "call_0"), (8, "tool", "more", None, "call_0"))
    calls = sorted((r.turn, r.line) for r in got if r.kind == "call")
    line = lambda query, result: f'{{"arguments":{{"query":"{query}"}},"id":"call_0","name":"search"{result}}}'
    assert calls == [
        (1, line("x", ',"result":"one"')), (3, line("lost", "")), (5, line("$call_0", ',"result":"two"')),
        (7, line("p", ',"result":"four"')), (7, line("q", ',"result":"more"'))]
    assert [(r.turn, '"result":"three"' in r.line) for r in got if r.kind == "result"] == [(8, True)]
    assert {r.turn: r.depth for r in got if r.kind == "call"} == {1: 0, 3: 0, 5: 1, 7: 0}
    assert not any("waits for itself" in r.problems for r in got)
