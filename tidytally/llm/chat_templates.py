"""Compile chat templates into Python closures.

A template is parsed once, everything that does not depend on the conversation is constant-folded, and each
remaining node is compiled to a closure. Templates are sandboxed by construction: names resolve through a plain dict,
and only allowlisted operators and filters can run. Attribute access, calls and imports are never evaluated.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tidytally.llm.chat_syntax import Node, parse

_LOOP_NAMES = frozenset(
    f"loop.{field}" for field in ("index0", "index", "first", "last", "length")
)
# Limits repeated doubling with ``set``, the only way a short template can build a huge value.
_MAX_CONCAT_PARTS = 10_000


class Escaper:
    """Reversibly escapes control strings in text.

    Backslashes are doubled, and ``\\.`` is inserted after the first character of each control string, including
    a partial control string at the end of the text.
    """

    def __init__(self, controls: Sequence[str]) -> None:
        if any(
            len(control) < 2 or "\\" in control or control.startswith(".")
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no full stop at its start"
            )
        patterns = [
            rf"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        prefixes = sorted(
            {control[:end] for control in controls for end in range(1, len(control))}
        )
        patterns += [
            rf"{re.escape(prefix[0])}(?={re.escape(prefix[1:])}\Z)"
            for prefix in prefixes
        ]
        self._starts = re.compile("|".join(patterns) or "(?!)")

    def escape(self, text: str) -> str:
        return self._starts.sub(r"\g<0>\\.", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(?:(\\)|\.)", r"\1", text)


class _Markup(str):
    """A string whose ``(text, is_trusted)`` pairs in ``parts`` distinguish template text from untrusted input."""

    parts: tuple[tuple[str, bool], ...]


def _make_markup(parts: Sequence[tuple[str, bool]]) -> _Markup:
    markup = _Markup("".join(part for part, _ in parts))
    markup.parts = tuple(parts)
    return markup


def _parts(value: Any) -> tuple[tuple[str, bool], ...]:
    return (
        value.parts
        if isinstance(value, _Markup)
        else (("" if value is None else str(value), False),)
    )


def _mark_trusted(value: Any) -> Any:
    return _make_markup([(value, True)]) if type(value) is str else value


def _concat_markup(left: Any, right: Any) -> _Markup:
    return _make_markup(_parts(left) + _parts(right))


def _make_text_filter(transform: Callable[[str], str]) -> Callable[[Any], str]:
    """Wrap ``transform`` as a filter whose output is trusted only if all of its input is trusted."""

    def apply_filter(value: Any) -> str:
        result = transform("".join(part for part, _ in _parts(value)))
        return (
            _mark_trusted(result)
            if all(is_trusted for _, is_trusted in _parts(value))
            else result
        )

    return apply_filter


_FUNCTIONS: dict[str, Callable[..., Any]] = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, values: item in values,
    "+": lambda left, right: (
        _concat_markup(left, right)
        if isinstance(left, str)
        else operator.index(left) + right
    ),
    "-": operator.sub,
    "~": _concat_markup,
    "%": lambda left, right: operator.index(left) % right,
    "list": lambda *values: values,
    "|trim": _make_text_filter(str.strip),
    "|lower": _make_text_filter(str.lower),
    "|upper": _make_text_filter(str.upper),
    "|capitalize": _make_text_filter(str.capitalize),
    "|length": len,
    "|default": lambda value, fallback: value or fallback,
}


class _RenderContext:
    """Mutable state for rendering a contiguous range of turns from one conversation."""

    def __init__(
        self, turns: Sequence[tuple[str, str]], first_index: int, n_turns: int
    ) -> None:
        self.turns = turns
        self.first_index = first_index
        self.n_turns = n_turns
        self.variables: dict[str, Any] = {}
        self.written: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []
        # Only the first part emits the output before the loop, and only the last part emits the output after it.
        self.muted = first_index > 0

    def write(self, text: str) -> None:
        if not self.muted:
            self.written.append(text)
            self.length += len(text)


class ChatTemplate:
    """A compiled chat template (see ``chat_syntax``) that prevents control string injection from conversation data.

    ``constants`` defines additional template names, such as ``bos_token``; ``add_generation_prompt`` defaults to
    false. At most one loop over ``messages`` is allowed. Its loop variable exposes ``role`` and ``content``, and
    ``loop`` exposes ``index, index0, first, last, length``. Variables ``set`` in the loop are scoped to that turn,
    so the parts of a long conversation can be rendered independently. ``controls`` lists the structural delimiters,
    which are escaped wherever they appear in the data. Unknown names, unknown filters and variables that could grow
    excessively large relative to the template and conversation raise ``ValueError`` at compile time.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str],
        constants: Mapping[str, Any] | None = None,
    ) -> None:
        constants = {"add_generation_prompt": False, **(constants or {})}
        if not all(
            value is None or type(value) in (str, int, bool)
            for value in constants.values()
        ):
            raise ValueError("constants must be strings, integers, booleans or None")
        parsed = parse(source)
        if _count_nodes(parsed, "for") > 1:
            raise ValueError("a template may loop over the messages only once")
        _compute_size_bound(parsed, {})
        self.escaper = Escaper(controls)
        self.tree = fold_constants(parsed, constants)
        self._render = _compile_node(self.tree, set(), self.escaper.escape)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_index: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns and return the text and the code point spans of its ``generation`` blocks.

        To render part of a conversation, pass its starting turn as ``first_index`` and the total count as ``n_turns``.
        """
        ctx = _RenderContext(
            turns, first_index, len(turns) if n_turns is None else n_turns
        )
        self._render(ctx)
        return "".join(ctx.written), ctx.loss_spans


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals."""
    children = tuple(fold_constants(child, constants) for child in node.children)
    match node.kind:
        case "constant":
            return Node("constant", _mark_trusted(node.value))
        case "name" if node.value in constants:
            return Node("constant", _mark_trusted(constants[node.value]))
        case "set" if node.value in constants:
            raise ValueError(f"the template sets the constant {node.value}")
        case "apply" if node.value not in _FUNCTIONS:
            raise ValueError(f"the template uses the unknown filter {node.value[1:]}")
        case "apply" if all(child.kind == "constant" for child in children):
            return Node(
                "constant", _FUNCTIONS[node.value](*(child.value for child in children))
            )
        case "apply" if node.value in ("and", "or") and children[0].kind == "constant":
            return children[bool(children[0].value) == (node.value == "and")]
        case "choose" if children[0].kind == "constant":
            return children[1] if children[0].value else children[2]
        case "write" if children[0].kind == "constant":
            return Node("text", "".join(part for part, _ in _parts(children[0].value)))
        case "block":
            return Node("block", None, _flatten_statements(children))
    return Node(node.kind, node.value, children)


def _flatten_statements(statements: Sequence[Node]) -> tuple[Node, ...]:
    flattened: list[Node] = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "text" and flattened and flattened[-1].kind == "text":
                flattened[-1] = Node("text", flattened[-1].value + node.value)
            elif node != Node("text", ""):
                flattened.append(node)
    return tuple(flattened)


def _count_nodes(node: Node, kind: str) -> int:
    return (node.kind == kind) + sum(
        _count_nodes(child, kind) for child in node.children
    )


def _compute_size_bound(node: Node, variable_bounds: dict[str, int]) -> int:
    """Return an upper bound on the number of strings in a node's value, updating ``variable_bounds`` in place."""
    child_bounds = [
        _compute_size_bound(child, variable_bounds) for child in node.children
    ]
    match node.kind:
        case "name":
            return variable_bounds.get(node.value, 1)
        case "choose":
            return max(child_bounds[1:])
        case "apply" if node.value == "list":
            # Converting a list to a string doubles the backslashes in its elements.
            return 2 * sum(child_bounds) + 1
        case "set" if child_bounds[0] > _MAX_CONCAT_PARTS:
            raise ValueError(
                f"the template joins more than {_MAX_CONCAT_PARTS} texts into one value"
            )
        case "set":
            variable_bounds[node.value] = max(
                child_bounds[0], variable_bounds.get(node.value, 1)
            )
    return sum(child_bounds) or 1


def _compile_node(
    node: Node, scope: set[str], escape: Callable[[str], str]
) -> Callable[[_RenderContext], Any]:
    """Compile a constant-folded node into a closure. ``scope`` accumulates the names of visible variables."""
    value = node.value
    if node.kind == "for":
        scope = scope | _LOOP_NAMES | {f"{value}.role", f"{value}.content"}
    child_fns = [_compile_node(child, scope, escape) for child in node.children]
    match node.kind:
        case "constant":
            return lambda ctx: value
        case "name" if value in scope:
            return lambda ctx: ctx.variables.get(value)
        case "name":
            raise ValueError(f"the template uses the unknown name {value}")
        case "apply":
            function = _FUNCTIONS[value]
            return lambda ctx: function(*[operand(ctx) for operand in child_fns])
        case "choose":
            test, then_branch, else_branch = child_fns
            return lambda ctx: then_branch(ctx) if test(ctx) else else_branch(ctx)
        case "text":
            return lambda ctx: ctx.write(value)
        case "write":
            return lambda ctx: ctx.write(
                "".join(
                    part if is_trusted else escape(part)
                    for part, is_trusted in _parts(child_fns[0](ctx))
                )
            )
        case "set":
            scope.add(value)
            return lambda ctx: ctx.variables.update({value: child_fns[0](ctx)})
        case "for":
            return _compile_loop(value, child_fns[0])
        case "generation" if _count_nodes(node, "generation") > 1:
            raise ValueError("the template nests generation blocks")
        case "generation":
            return _compile_generation(child_fns[0])
    return lambda ctx: [statement(ctx) for statement in child_fns]


def _compile_loop(
    loop_var: str, body: Callable[[_RenderContext], Any]
) -> Callable[[_RenderContext], None]:
    def render_loop(ctx: _RenderContext) -> None:
        outer_variables, ctx.muted = ctx.variables, False
        for index, (role, content) in enumerate(ctx.turns, ctx.first_index):
            ctx.variables = outer_variables | {
                f"{loop_var}.role": role,
                f"{loop_var}.content": content,
                "loop.index0": index,
                "loop.index": index + 1,
                "loop.first": index == 0,
                "loop.last": index == ctx.n_turns - 1,
                "loop.length": ctx.n_turns,
            }
            body(ctx)
        ctx.variables, ctx.muted = (
            outer_variables,
            ctx.first_index + len(ctx.turns) < ctx.n_turns,
        )

    return render_loop


def _compile_generation(
    body: Callable[[_RenderContext], Any],
) -> Callable[[_RenderContext], None]:
    def render_generation(ctx: _RenderContext) -> None:
        start = ctx.length
        body(ctx)
        if ctx.length > start:
            ctx.loss_spans.append((start, ctx.length))

    return render_generation
