"""A small, sandboxed template language for conversations.

``compile_template`` parses the source into a syntax tree, folds what is
constant and turns the rest into Python closures. Templates hold text,
``{{ expression }}`` and the blocks ``for``/``endfor``, ``if``/``elif``/``else``/
``endif`` and ``generation``/``endgeneration``; the last marks what a model
should learn to write. Expressions have strings, whole numbers, ``true``,
``false``, ``none``, names, ``item.key`` or ``item['key']``, ``==``, ``!=``,
``in``, ``not``, ``and``, ``or``, ``+`` (which joins texts) and filters such as
``text | trim``. Keys are looked up in mappings only, so a template reaches no
Python attribute, function or file. Missing names and keys, and ``none``, print
as nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]  # text, and whether the model learns to write it
Filters = Mapping[str, Callable[[str], str]]
BLOCK = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(\w+)|(==|!=|[().\[\]|+]))""", re.DOTALL)
LITERALS = {"true": True, "false": False, "none": None}
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
COMMON_FILTERS: Filters = {"trim": str.strip, "lower": str.lower, "upper": str.upper}


class TemplateError(ValueError):
    """The template's source is not valid."""


def shown(value: Any) -> str:
    return "" if value is None else str(value)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A pure function of other expressions; constant if all of them are."""

    function: Callable[..., Any]
    parts: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: list


@dataclass(frozen=True)
class Choice:
    test: Any
    then: list
    otherwise: list


@dataclass(frozen=True)
class Generation:
    body: list


def look_up(item: Any, key: Any) -> Any:
    return item.get(key) if isinstance(item, Mapping) else None


def apply(function: Callable[..., Any], *parts: Any) -> Any:
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return Apply(function, parts)


class Expression:
    """Parses one expression; the weakest operators come first."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:].strip()[:20]!r}")
            self.tokens.append(match.groups())
            at = match.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of the words or signs in ``wanted``."""
        if self.at < len(self.tokens):
            _, _, word, sign = self.tokens[self.at]
            if (word or sign) in wanted:
                self.at += 1
                return word or sign
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted!r}")

    def name(self) -> str:
        if self.at == len(self.tokens) or not self.tokens[self.at][2]:
            raise TemplateError("expected a name")
        self.at += 1
        return self.tokens[self.at - 1][2]

    def whole(self) -> Any:
        found = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {next(filter(None, self.tokens[self.at]))!r}")
        return found

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = apply(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> Any:
        left = self.inverse()
        while self.take("and"):
            left = apply(lambda a, b: a and b, left, self.inverse())
        return left

    def inverse(self) -> Any:
        if self.take("not"):
            return apply(lambda a: not a, self.inverse())
        left = self.joined()
        if sign := self.take("==", "!=", "in"):
            compare = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: shown(a) in shown(b)}
            left = apply(compare[sign], left, self.joined())
        return left

    def joined(self) -> Any:
        left = self.item()
        while self.take("+"):
            left = apply(lambda a, b: shown(a) + shown(b), left, self.item())
        return left

    def item(self) -> Any:
        found = self.atom()
        while sign := self.take(".", "[", "|"):
            if sign == "|":
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                found = apply(lambda a, change=self.filters[name]: change(shown(a)), found)
            elif sign == ".":
                found = apply(look_up, found, Constant(self.name()))
            else:
                found = apply(look_up, found, self.either())
                self.need("]")
        return found

    def atom(self) -> Any:
        if self.take("("):
            found = self.either()
            self.need(")")
            return found
        if self.at == len(self.tokens) or self.tokens[self.at][3]:
            raise TemplateError("expected a value")
        text, number, word, _ = self.tokens[self.at]
        self.at += 1
        if text:
            return Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if number:
            return Constant(int(number))
        return Constant(LITERALS[word]) if word in LITERALS else Name(word)


class Parser:
    """Turns a template into a list of nodes, constants folded and joined."""

    def __init__(self, source: str, filters: Filters):
        self.parts, self.filters, self.at = BLOCK.split(source), filters, 0

    def expression(self, source: str) -> Any:
        return Expression(source, self.filters).whole()

    def body(self, *ends: str) -> tuple[list, str, str]:
        """Nodes up to a block named in ``ends``, its name and what follows the name."""
        nodes: list = []
        while self.at < len(self.parts):
            part, is_block = self.parts[self.at], self.at % 2
            self.at += 1
            if not is_block:
                self.add(nodes, Constant(part))
            elif part.startswith("{{"):
                self.add(nodes, apply(shown, self.expression(part[2:-2])))
            else:
                name, _, rest = part[2:-2].strip().partition(" ")
                if name in ends:
                    return nodes, name, rest
                for node in self.block(name, rest):
                    self.add(nodes, node)
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return nodes, "", ""

    def add(self, nodes: list, node: Any) -> None:
        if isinstance(node, Constant) and nodes and isinstance(nodes[-1], Constant):
            node = Constant(nodes.pop().value + node.value)
        if node != Constant(""):
            nodes.append(node)

    def block(self, name: str, rest: str) -> list:
        if name == "for":
            match = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)
            if not match:
                raise TemplateError(f"unexpected {rest!r}")
            return [Loop(match[1], self.expression(match[2]), self.body("endfor")[0])]
        if name == "generation":
            return [Generation(self.body("endgeneration")[0])]
        if name == "if":
            return self.choice(rest)
        raise TemplateError(f"unexpected block {name!r}")

    def choice(self, test: str) -> list:
        condition = self.expression(test)
        then, end, rest = self.body("elif", "else", "endif")
        otherwise = self.choice(rest) if end == "elif" else self.body("endif")[0] if end == "else" else []
        if isinstance(condition, Constant):
            return then if condition.value else otherwise
        return [Choice(condition, then, otherwise)]


def value_of(node: Any) -> Callable[[dict], Any]:
    """A closure that gives an expression's value in a scope of names."""
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    parts, function = [value_of(p) for p in node.parts], node.function
    if len(parts) == 1:
        (only,) = parts
        return lambda scope: function(only(scope))
    first, second = parts
    return lambda scope: function(first(scope), second(scope))


def writer(nodes: list, learned: bool) -> Callable[[dict], Iterator[Piece]]:
    """A closure that writes nodes piece by piece."""
    writers = [write_node(node, learned) for node in nodes]

    def write(scope: dict) -> Iterator[Piece]:
        for one in writers:
            yield from one(scope)

    return write


def write_node(node: Any, learned: bool) -> Callable[[dict], Iterable[Piece]]:
    if isinstance(node, Generation):
        return writer(node.body, True)
    if isinstance(node, Choice):
        test, then, otherwise = value_of(node.test), writer(node.then, learned), writer(node.otherwise, learned)
        return lambda scope: then(scope) if test(scope) else otherwise(scope)
    if isinstance(node, Loop):
        items, body = value_of(node.items), writer(node.body, learned)

        def repeat(scope: dict) -> Iterator[Piece]:
            for item in items(scope) or ():
                yield from body(scope | {node.name: item})

        return repeat
    if isinstance(node, Constant):
        piece = [(node.value, learned)]
        return lambda scope: piece
    text = value_of(node)
    return lambda scope: [(text(scope), learned)]


def compile_template(source: str, filters: Filters = COMMON_FILTERS) -> Callable[[dict], Iterator[Piece]]:
    """A function from named values to the pieces of the rendered text.

    Loops read their items one at a time, so a conversation may be a stream.
    """
    return writer(Parser(source, filters).body()[0], False)
