import hashlib

import pytest

from shelfwise.llm import chat
from shelfwise.llm.templates import Constant, Parser, TemplateError, compile_template


def render(source, **values):
    return "".join(text for text, _ in compile_template(source)(values))


def test_template_language():
    source = "{% for m in ms %}{% if m.r == 'a' and not m['x'] %}A{% elif m.r in 'bc' %}{{ m.r | upper }}{% else %}-{% endif %}{% endfor %}"
    assert render(source, ms=iter([{"r": "a"}, {"r": "a", "x": 1}, {"r": "b"}])) == "A-B"
    assert render("{{ missing.key }}{{ 'a\\n' + 1 }}{{ ('x' == 'x') and 'yes' }}{{ none }}") == "a\n1yes"
    pieces = list(compile_template("a{% generation %}b{{ c }}{% endgeneration %}d")({"c": "C"}))
    assert pieces == [("a", False), ("b", True), ("C", True), ("d", False)]


def test_constants_fold():
    source = "a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}{{ x }}{% else %}d{% endif %}{{ 3 }}"
    assert Parser(source, {"upper": str.upper}).body()[0] == [Constant("abCd3")]


@pytest.mark.parametrize("source", ["{% if x %}", "{{ x.__class__() }}", "{{ x | unknown }}", "{% import os %}", "{{ }}", "{% for x %}{% endfor %}", "{{ a b }}"])
def test_invalid_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_templates_reach_no_python_attributes():
    assert render("{{ x.__class__ }}{{ x['__len__'] }}", x="text") == ""


def test_conversations_read_back_whatever_they_say(spark):
    # Made-up turns that contain the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\s> [\\\\/INST] <s><s>", "", None, "é\U0001f600" * 9, "[INST]" * 30000]
    rows = [(c, t, ["user", "assistant", None][(t + c) % 3], texts[(t * c) % 6]) for c in range(12) for t in range(c)]
    turns = spark.createDataFrame(rows + rows[-1:], "conv_id long, turn int, role string, text string").repartition(3)
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    formatted = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    rows = sorted([(c, t, r or "", x or "") for c, t, r, x in rows + rows[-1:]])
    assert set(found) == set(formatted) == set(range(1, 12))
    for conv_id, row in found.items():
        mine = [(r, x) for c, _, r, x in rows if c == conv_id]
        learned = "".join(x for r, x in mine if r == "assistant")
        whole = formatted[conv_id]
        assert row.n_turns == len(mine) and row.formatted_chars == len(whole.formatted)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in mine).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert list(chat.read_back([whole.formatted])) == mine
        assert "".join(chat.unescape(whole.formatted[a:b]) for a, b in zip(whole.learn_start, whole.learn_end)) == learned
    assert chat.conversation_digests(turns.where("false")).count() == 0
