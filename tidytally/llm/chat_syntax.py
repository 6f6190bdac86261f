"""Parse chat templates written in a small subset of Jinja, the format in which they are commonly published.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. The supported ``{% ... %}`` statements are ``if``,
``elif``, ``else``, ``for name in messages``, ``set name = expression`` and ``generation``, with their ``end`` tags.
A ``-`` just inside a tag delimiter strips the whitespace on that side.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Iterator
from typing import Any, NamedTuple, NoReturn


class Node(NamedTuple):
    """An abstract syntax tree (AST) node.

    Expressions are ``constant``, ``name``, ``apply`` (an operator or filter) and ``choose`` (test, then, else).
    Statements are ``block``, ``write``, ``choose``, ``for``, ``set`` and ``generation``.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"\{{\{{(?P<write>(?:{_STRING_PATTERN}|[^'\"])*?)\}}\}}"
    rf"|\{{%(?P<statement>(?:{_STRING_PATTERN}|[^'\"])*?)%\}}"
    r"|\{#(?P<comment>.*?)#\}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
_PRECEDENCE = {
    operator: level
    for level, operators in enumerate(
        ("or", "and", "not", "== != < <= > >= in", "+ -", "~", "%"), 1
    )
    for operator in operators.split()
}
_MAX_NESTING = 50


def parse(source: str) -> Node:
    """Parse a template into an AST. Raises ``ValueError`` for invalid or unsupported syntax."""
    return _Parser(source).block()


def _pieces(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` for each literal text segment and tag in the template."""
    position, trim_next = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        tag_body = tag[tag.lastgroup] if tag else ""
        if unclosed_tag := re.search(r"\{[{%#].{0,20}", text):
            raise ValueError(f"the template does not close {unclosed_tag[0]!r}")
        text = text.lstrip() if trim_next else text
        yield "text", text.rstrip() if tag_body.startswith("-") else text
        if tag:
            yield tag.lastgroup, tag_body.removeprefix("-").removesuffix("-")
            position = tag.end()
            trim_next = tag_body.endswith("-")


class _Parser:
    def __init__(self, source: str) -> None:
        self._pieces = _pieces(source)
        self._tag = ""
        self._tokens = deque()
        self._nesting = 0

    def block(self, *end_tokens: str) -> Node:
        """Parse statements until one of ``end_tokens`` is reached, leaving that token unconsumed."""
        self._nest(1)
        statements = []
        for kind, self._tag in self._pieces:
            if kind == "text":
                statements.append(Node("write", None, (Node("constant", self._tag),)))
            elif kind != "comment":
                self._tokens = deque(_TOKEN_PATTERN.findall(self._tag))
                if kind == "statement" and self._peek() in end_tokens:
                    break
                statements.append(
                    Node("write", None, (self._expression(),))
                    if kind == "write"
                    else self._statement()
                )
                self._expect("")
        else:
            if end_tokens:
                raise ValueError(f"the template ends without {end_tokens[-1]}")
        self._nest(-1)
        return Node("block", None, tuple(statements))

    def _statement(self) -> Node:
        match self._take():
            case "if":
                return self._conditional()
            case "for":
                name = self._name()
                self._expect("in", "messages")
                return Node("for", name, (self._body("endfor"),))
            case "set":
                name = self._name()
                self._expect("=")
                return Node("set", name, (self._expression(),))
            case "generation":
                return Node("generation", None, (self._body("endgeneration"),))
        self._fail("unexpected statement")

    def _body(self, end_token: str) -> Node:
        self._expect("")
        body = self.block(end_token)
        self._take()
        return body

    def _conditional(self) -> Node:
        test = self._expression()
        self._expect("")
        then_branch = self.block("elif", "else", "endif")
        end_token = self._take()
        if end_token == "elif":
            return Node("choose", None, (test, then_branch, self._conditional()))
        return Node(
            "choose",
            None,
            (
                test,
                then_branch,
                self._body("endif") if end_token == "else" else Node("block"),
            ),
        )

    def _expression(self) -> Node:
        value = self._operation(1)
        if not self._accept("if"):
            return value
        test = self._operation(1)
        return Node(
            "choose",
            None,
            (
                test,
                value,
                self._expression() if self._accept("else") else Node("constant", ""),
            ),
        )

    def _operation(self, min_precedence: int) -> Node:
        """Parse an expression by precedence climbing, consuming operators of at least ``min_precedence``."""
        self._nest(1)
        left = (
            _make_apply_node("not", self._operation(_PRECEDENCE["not"]))
            if self._accept("not")
            else self._filtered()
        )
        while (
            precedence := _PRECEDENCE.get(
                "in" if self._peek() == "not" else self._peek(), 0
            )
        ) >= min_precedence:
            operator = self._take()
            if operator == "not":
                self._expect("in")
            right = self._operation(precedence + 1)
            left = (
                _make_apply_node("not", _make_apply_node("in", left, right))
                if operator == "not"
                else _make_apply_node(operator, left, right)
            )
        self._nest(-1)
        return left

    def _filtered(self) -> Node:
        value = self._primary()
        while self._accept("|"):
            value = _make_apply_node(
                f"|{self._name()}",
                value,
                *(self._listed(")") if self._accept("(") else ()),
            )
        return value

    def _primary(self) -> Node:
        if self._accept("("):
            expression = self._expression()
            self._expect(")")
            return expression
        if self._accept("["):
            return _make_apply_node("list", *self._listed("]"))
        if (
            re.fullmatch(rf"{_STRING_PATTERN}|\d+", self._peek(), re.DOTALL | re.ASCII)
            or self._peek().lower() in _KEYWORD_LITERALS
        ):
            return Node("constant", self._literal())
        path = [self._name()]
        while self._peek() in (".", "["):
            if self._take() == ".":
                path.append(self._name())
            else:
                path.append(str(self._literal()))
                self._expect("]")
        return Node("name", ".".join(path))

    def _listed(self, end_token: str) -> list[Node]:
        values = []
        while not self._accept(end_token):
            values.append(self._expression())
            if self._peek() != end_token:
                self._expect(",")
        return values

    def _literal(self) -> Any:
        token = self._take()
        try:
            return (
                _KEYWORD_LITERALS[token.lower()]
                if token.lower() in _KEYWORD_LITERALS
                else ast.literal_eval(token.replace("\n", r"\n"))
            )
        except (SyntaxError, ValueError):
            self._fail("expected a string or a number")

    def _name(self) -> str:
        return (
            self._take()
            if self._peek().isidentifier()
            else self._fail("expected a name")
        )

    def _peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def _take(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def _accept(self, token: str) -> bool:
        return self._peek() == token and self._take() == token

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                self._fail(f"expected {token or 'nothing more'}")

    def _nest(self, delta: int) -> None:
        self._nesting += delta
        if self._nesting > _MAX_NESTING:
            self._fail("nested too deeply")

    def _fail(self, message: str) -> NoReturn:
        raise ValueError(f"{message} in the template's tag {self._tag.strip()[:80]!r}")


def _make_apply_node(operator: str, *operands: Node) -> Node:
    return Node("apply", operator, operands)
