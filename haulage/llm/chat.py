"""Conversations rendered as training text by a small compiled template language.

A template is text with ``{{ expression }}`` and the blocks ``for``/``endfor``,
``if``/``else``/``endif`` and ``generation``/``endgeneration``; the last marks what a model
learns to write. It is parsed into a syntax tree, constant parts are folded together, and
each node becomes a Python closure. Expressions are names, fields, string literals, ``==``
and the filters of FILTERS: a template can read the conversation and nothing else.

Texts are escaped, so whatever they contain, the turns can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks turns as ``### role: text </turn>``.
TEMPLATE = ("{% for turn in turns %}### {{ turn.role | escape }}: {% if turn.role == 'assistant' %}"
            "{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}"
            "{% endif %} </turn>\n{% endfor %}")
#: How the default template's output is read back.
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*) </turn>\n", re.S)

TOKEN = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
PART = re.compile(r"\s*(?:'([^']*)'|(\w+(?:\.\w+)*)|(==|\|))")


def escape(text: str) -> str:
    """A backslash before every character that a control string could begin with."""
    return re.sub(r"[\\#<:]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "upper": str.upper, "trim": str.strip}


class TemplateError(ValueError):
    """A template that does not follow the language."""


class Output:
    """Rendered text and the spans of it, in characters, that a model learns to write."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _expression(source: str) -> tuple:
    """Syntax tree of an expression: ("text", s), ("name", path), ("equal", a, b) or ("filter", name, a)."""
    parts, at = [], 0
    while source[at:].strip():
        found = PART.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:]!r}")
        parts.append(found.groups())
        at = found.end()

    def value() -> tuple:
        if not parts or parts[0][2]:
            raise TemplateError(f"a value is missing in {source!r}")
        literal, name, _ = parts.pop(0)
        tree = ("text", literal) if name is None else ("name", name.split("."))
        while parts and parts[0][2] == "|":
            parts.pop(0)
            if not parts or parts[0][1] not in FILTERS:
                raise TemplateError(f"unknown filter in {source!r}")
            name = parts.pop(0)[1]
            tree = ("text", FILTERS[name](tree[1])) if tree[0] == "text" else ("filter", name, tree)
        return tree

    tree = value()
    if parts and parts[0][2] == "==":
        parts.pop(0)
        tree = ("equal", tree, value())
    if parts:
        raise TemplateError(f"unexpected end of {source!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """Syntax tree of a template, neighbouring constant texts joined."""
    pieces, at = [], 0
    for found in TOKEN.finditer(template):
        pieces += [("text", template[at:found.start()]),
                   ("print", found[1]) if found[1] is not None else ("tag", found[2].split(None, 1))]
        at = found.end()
    pieces.append(("text", template[at:]))

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            kind, content = pieces.pop(0)
            if kind == "print":
                tree = _expression(content)
                kind, content = tree if tree[0] == "text" else ("print", tree)
            if kind == "text":
                if nodes and nodes[-1][0] == "text":
                    content = nodes.pop()[1] + content
                if content:
                    nodes.append(("text", content))
            elif kind == "print":
                nodes.append((kind, content))
            else:
                name, rest = (content + ["", ""])[:2]
                name = name.strip()
                if name in ends:
                    return nodes, name
                if name == "for" and (loop := re.fullmatch(r"(\w+) in (\S+)\s*", rest)):
                    nodes.append(("for", loop[1], _expression(loop[2]), block(("endfor",))[0]))
                elif name == "if":
                    then, end = block(("else", "endif"))
                    nodes.append(("if", _expression(rest), then, block(("endif",))[0] if end == "else" else []))
                elif name == "generation":
                    nodes.append(("generation", block(("endgeneration",))[0]))
                else:
                    raise TemplateError(f"unexpected block {name!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    return block(())[0]


def _value(tree: tuple) -> Callable[[dict], object]:
    if tree[0] == "text":
        return lambda names: tree[1]
    if tree[0] == "equal":
        left, right = _value(tree[1]), _value(tree[2])
        return lambda names: left(names) == right(names)
    if tree[0] == "filter":
        apply, inner = FILTERS[tree[1]], _value(tree[2])
        return lambda names: apply(inner(names))
    first, *fields = tree[1]

    def look_up(names: dict) -> object:
        found = names[first]
        for field in fields:
            found = found[field]
        return found

    return look_up


def _closure(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = []
    for node in nodes:
        if node[0] == "text":
            steps.append(lambda names, out, text=node[1]: out.write(text))
        elif node[0] == "print":
            steps.append(lambda names, out, value=_value(node[1]): out.write(str(value(names))))
        elif node[0] == "if":
            def choose(names, out, test=_value(node[1]), then=_closure(node[2]), other=_closure(node[3])):
                (then if test(names) else other)(names, out)
            steps.append(choose)
        elif node[0] == "for":
            def repeat(names, out, name=node[1], values=_value(node[2]), body=_closure(node[3])):
                for item in values(names):
                    body({**names, name: item}, out)
            steps.append(repeat)
        else:
            def generate(names, out, body=_closure(node[1])):
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))
            steps.append(generate)

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[list[dict]], Output]:
    """A function from a list of turns (``role`` and ``text``) to the rendered conversation."""
    run = _closure(parse(template))

    def render(turns: list[dict]) -> Output:
        out = Output()
        run({"turns": turns}, out)
        return out

    return render


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation in the default template."""
    found, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        found.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return found


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learnt``, the spans of
    characters (start, end) that a model learns to write.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows stay. Null
    roles and texts count as empty. A conversation is one training text, so it is put
    together in one place, whatever its length."""
    whole = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    # ids go in as text, since whole numbers beside a null would be rounded
    whole = whole.withColumn("conv_id", F.col("conv_id").cast("string"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apply = compile_template(template)
        for batch in batches:
            found = [apply(list(said)) for said in batch["turns"]]
            ids = pd.array([None if i is None else int(i) for i in batch["conv_id"]], "Int64")
            yield pd.DataFrame({"conv_id": ids, "formatted": ["".join(x.parts) for x in found],
                                "learnt": [[{"start": a, "end": b} for a, b in x.spans] for x in found]})

    return whole.mapInPandas(render, "conv_id long, formatted string, learnt array<struct<start:long,end:long>>")
