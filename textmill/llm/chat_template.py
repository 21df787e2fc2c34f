"""A small template language for conversations, compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in list %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``; each ends with
``{% end... %}``. What stands inside a generation block is what a model is trained to write.
Expressions have names, keys (``turn.role`` reads a mapping's key, never an attribute), text and
whole numbers, ``== != + not and or`` and filters (``| escape``). Nothing else can be reached from
a template: it is parsed into a tree of its own, constants are folded, and each node becomes a
closure over the closures of its parts.

``escape`` keeps control strings out of texts: a backslash goes behind the first character of
each, and one more where backslashes stand there already, so ``unescape`` gives back any text.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of this format, and those of others that a text must not carry either.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}"
)

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:(?P<name>[A-Za-z_]\w*)|(?P<number>\d+)|'(?P<single>[^']*)'|"(?P<double>[^"]*)"|(?P<sign>==|!=|[|+.()\[\]]))""")


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Call(NamedTuple):
    """An operator or filter on parts."""

    name: str
    parts: tuple


class Output(NamedTuple):
    value: tuple


class Loop(NamedTuple):
    name: str
    over: tuple
    body: tuple


class Choice(NamedTuple):
    """(condition, body) in order; the first true one is rendered."""

    branches: tuple


class Generation(NamedTuple):
    body: tuple


class TemplateError(ValueError):
    """The template isn't in the language."""


def _key(value: Any, key: Any) -> Any:
    if isinstance(value, (dict, list)):
        return value[key]
    raise TemplateError(f"{key!r} is no key of {type(value).__name__}")


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "not": lambda a: not a, "key": _key, "trim": lambda a: a.strip(), "upper": lambda a: a.upper(),
}


def fold(node: tuple) -> tuple:
    """An operator on constants is a constant; so is a choice that constants decide."""
    if isinstance(node, Call) and node.name in OPERATORS and all(isinstance(x, Constant) for x in node.parts):
        return Constant(OPERATORS[node.name](*(x.value for x in node.parts)))
    if isinstance(node, Call) and node.name in ("and", "or") and isinstance(node.parts[0], Constant):
        return node.parts[bool(node.parts[0].value) == (node.name == "and")]
    return node


class Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, text: str):
        self.text, self.tokens, at = text, [], 0
        text = text.rstrip()
        while at < len(text):
            if not (m := TOKENS.match(text, at)):
                raise TemplateError(f"unexpected {text[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("sign", "name") and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"{sign!r} is missing in {self.text!r}")

    def whole(self) -> tuple:
        node = self.any_of(("or", "and"))
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.text!r}")
        return node

    def any_of(self, words: tuple) -> tuple:
        if not words:
            return Call("not", (self.any_of(()),)) if self.take("not") else self.compared()
        node = self.any_of(words[1:])
        while self.take(words[0]):
            node = fold(Call(words[0], (node, self.any_of(words[1:]))))
        return fold(node)

    def compared(self) -> tuple:
        node = self.summed()
        while sign := self.take("==", "!="):
            node = fold(Call(sign, (node, self.summed())))
        return node

    def summed(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = fold(Call("+", (node, self.filtered())))
        return node

    def filtered(self) -> tuple:
        node = self.atom()
        while sign := self.take("|", ".", "["):
            if sign == "[":
                node = fold(Call("key", (node, self.any_of(("or", "and")))))
                self.need("]")
                continue
            kind, name = self.tokens[self.at] if self.at < len(self.tokens) else ("", "")
            if kind != "name" or sign == "|" and name not in ("escape", "trim", "upper"):
                raise TemplateError(f"no filter or key {name!r} in {self.text!r}")
            self.at += 1
            node = fold(Call("key", (node, Constant(name))) if sign == "." else Call(name, (node,)))
        return node

    def atom(self) -> tuple:
        if self.take("("):
            node = self.any_of(("or", "and"))
            self.need(")")
            return node
        kind, value = self.tokens[self.at] if self.at < len(self.tokens) else ("", "")
        self.at += 1
        if kind in ("single", "double"):
            return Constant(value)
        if kind == "number":
            return Constant(int(value))
        if kind == "name" and value not in ("and", "or", "not"):
            return Name(value)
        raise TemplateError(f"a value is missing in {self.text!r}")


def parse(template: str) -> tuple:
    """The template's tree. Text next to text is one constant."""
    parts, at = TAGS.split(template), 0

    def body(*ends: str) -> tuple[tuple, str]:
        nonlocal at
        nodes: list = []
        while at < len(parts):
            part = parts[at]
            at += 1
            if not part.startswith(("{{", "{%")):
                add(nodes, Constant(part))
                continue
            inner = part[2:-2].strip()
            if part.startswith("{{"):
                add(nodes, Expression(inner).whole())
                continue
            word, _, rest = inner.partition(" ")
            if word in ends:
                return tuple(nodes), inner
            if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                nodes.append(Loop(m[1], Expression(m[2]).whole(), body("endfor")[0]))
            elif word == "if":
                branches, head = [], inner
                while head != "endif":
                    condition = Expression(head.partition(" ")[2]).whole() if head != "else" else Constant(True)
                    inside, head = body("elif", "else", "endif")
                    branches.append((condition, inside))
                branches = [x for x in branches if not isinstance(x[0], Constant) or x[0].value]
                nodes.append(Choice(tuple(branches)))
            elif word == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"no block {inner!r} here")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), ""

    def add(nodes: list, value: tuple) -> None:
        if isinstance(value, Constant):
            if nodes and isinstance(nodes[-1], Constant):
                value = Constant(nodes.pop().value + str(value.value))
            if value.value != "":
                nodes.append(Constant(str(value.value)))
        else:
            nodes.append(Output(value))

    return body()[0]


@functools.cache
def _control_pattern(controls: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in controls))


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    return _control_pattern(controls).sub(lambda m: m[0] + "\\", text)


def unescape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    return _control_pattern(controls).sub(lambda m: m[0][1:], text)


class Writer:
    """What has been rendered, and which spans of it were generated."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def compile_template(template: str, controls: tuple[str, ...] = CONTROLS) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from a template's values to the rendered text and its generated spans."""
    known = OPERATORS | {"escape": lambda text: escape(text, controls)}

    def value(node: tuple) -> Callable[[dict], Any]:
        if isinstance(node, Constant):
            return lambda scope, x=node.value: x
        if isinstance(node, Name):
            return lambda scope, x=node.name: scope[x]
        parts = [value(x) for x in node.parts]
        if node.name in ("and", "or"):
            a, b = parts
            return (lambda scope: a(scope) and b(scope)) if node.name == "and" else (lambda scope: a(scope) or b(scope))
        apply = known[node.name]
        if len(parts) == 1:
            return lambda scope, a=parts[0]: apply(a(scope))
        return lambda scope, a=parts[0], b=parts[1]: apply(a(scope), b(scope))

    def block(nodes: tuple) -> Callable[[dict, Writer], None]:
        steps = [step(x) for x in nodes]

        def run(scope: dict, out: Writer) -> None:
            for x in steps:
                x(scope, out)

        return run

    def step(node: tuple) -> Callable[[dict, Writer], None]:
        if isinstance(node, Constant):
            return lambda scope, out, x=node.value: out.write(x)
        if isinstance(node, Output):
            return lambda scope, out, x=value(node.value): out.write(str(x(scope)))
        if isinstance(node, Loop):
            over, body = value(node.over), block(node.body)

            def loop(scope: dict, out: Writer) -> None:
                for x in over(scope):
                    body(scope | {node.name: x}, out)

            return loop
        if isinstance(node, Choice):
            branches = [(value(condition), block(body)) for condition, body in node.branches]

            def choose(scope: dict, out: Writer) -> None:
                for condition, body in branches:
                    if condition(scope):
                        return body(scope, out)

            return choose
        body = block(node.body)

        def generate(scope: dict, out: Writer) -> None:
            start = out.size
            body(scope, out)
            out.generated.append((start, out.size))

        return generate

    whole = block(parse(template))

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Writer()
        whole(scope, out)
        return "".join(out.parts), out.generated

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts back from text that TEMPLATE rendered."""
    turns = [x.partition("<|text|>") for x in formatted.replace("<|end|>", "").split("<|turn|>")[1:]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``generated`` (spans of code points, end exclusive).
    Rows are ordered by turn, and by role and text where turns tie; repeated rows stay; null
    roles and texts are empty, a null turn comes first, rows without a ``conv_id`` are one
    conversation. Other columns are ignored. One conversation is one text and so one row.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for batch in batches:
            made = [render({"turns": [{"role": x["role"], "text": x["text"]} for x in own]}) for own in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "formatted": [x for x, _ in made],
                "generated": [[{"start": a, "end": b} for a, b in spans] for _, spans in made]})

    return rows.mapInPandas(run, "conv_id bigint, formatted string, generated array<struct<start:bigint,end:bigint>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all generated text), ``formatted_chars``.
    """
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [read_turns(x) for x in batch["formatted"]]
            loss = ["".join(unescape(x[s["start"] : s["end"]]) for s in spans) for x, spans in zip(batch["formatted"], batch["generated"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "n_turns": [len(x) for x in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in x)) for x in turns],
                "loss_chars": [len(x) for x in loss], "loss_sha256": [digest(x) for x in loss],
                "formatted_chars": [len(x) for x in batch["formatted"]]})

    return formatted.mapInPandas(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
