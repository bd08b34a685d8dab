"""Preference rows from made-up conversations."""

from __future__ import annotations

from millwright.llm.preferences import preference_rows

TURNS = "conv_id long, turn int, role string, text string, prompt string"


def plain(turns):
    return "".join(f"<|{r or 'unknown'}|>\n{t or ''}<|end|>\n" for r, t in turns)


def test_shared_turns_are_rendered_once(spark):
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No."), ("user", "Why?")
    pairs = {
        1: ([ask, good], [ask, bad], 1),
        2: ([ask, good, more, good], [ask, good, more, bad], 3),
        3: ([ask, good], [ask, good], 2),
        4: ([ask, good, more], [ask, good], 2),
        5: ([(None, None), good], [(None, None), bad], 1),
        6: ([good] * 300 + [bad], [good] * 300 + [more, good], 300),
        7: ([good], [ask], 0),
    }

    def table(side):
        rows = [(i, n, *t, "clash") for i, p in pairs.items() for n, t in enumerate(p[side])]
        return spark.createDataFrame([*rows, rows[0], (None, 0, "user", "no id", ""), (90 + side, 0, *ask, "")], TURNS)

    got = {r["conv_id"]: r for r in preference_rows(table(0), table(1)).collect()}
    assert set(got) == set(pairs)
    for i, (chosen, rejected, shared) in pairs.items():
        row = got[i]
        assert row["shared_turns"] == shared and row["prompt"] == plain(chosen[:shared])
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            assert "".join(s["text"] for s in row[side]) == plain(turns[shared:])
            learned = "".join(s["text"] for s in row[side] if s["learn"])
            assert learned == "".join(f"{t}<|end|>\n" for r, t in turns[shared:] if r == "assistant")
    assert preference_rows(table(0).limit(0), table(1)).count() == 0
