"""Language-agnostic parsing of assignments in text.

The lexer handles syntax common to most source and config formats: `name = value`, `name: value`, `:=`, `=>`, `+=`,
quoted and subscripted keys, type annotations, command-line options, directives such as `#define`, setters, calls such
as `put("name", value)`, XML elements, and entries with a `name` and a `value`. A value is a concatenation of quoted
literals, indented blocks, bare words and previously assigned variables, which may also be interpolated as `$name` or
`{name}`. Values may contain nested key-value pairs, as in connection strings and URLs with a password, and a quoted
value may start on the next line. `a, b = x, y` yields two pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import regex

from subledger.llm.secrets.names import folded_name
from subledger.llm.secrets.values import Value

# Name suffixes of functions that take a key followed by its value or default.
_KEYED_CALL_PATTERN = (
    "add|config|define|env|get|header|option|property|put|set|setdefault"
)
_KEY_ARGUMENT_PATTERN = r"""\s*+["'](?P<name>[\w.-]++)["']\s*+,\s*+"""

_TARGET_RE = regex.compile(
    rf"""
    <(?P<name>[A-Za-z_][\w.-]*+)>(?P<element>)
    | (?<![^\n;]) [ \t]*+\(? (?: (?P<earlier>[A-Za-z_][\w.]*+) [ \t]*+,[ \t]*+ )++
      (?P<name>[A-Za-z_][\w.]*+) \)?[ \t]++ (?P<operator>:?=) (?![=~>])
    | (?<!\S) (?: -- | (?:\#define|ARG|ENV|setenv)[ \t]++ ) (?P<name>[A-Za-z_][\w.-]*+) [ \t]++(?![-=:])
    | (?<=(?i:{_KEYED_CALL_PATTERN})\() {_KEY_ARGUMENT_PATTERN}
    | (?P<name>) :(?=//[^\s/:@]*+:[^\s/@]++@)
    | (?P<name>[A-Za-z_][\w.-]*+)(*SKIP)
      (?: (?=\((?!{_KEY_ARGUMENT_PATTERN})) (?<=\b(?:set|with)[A-Z_]\w*)
        | ["']?\]?[ \t]*+
          (?: :[ \t]*+&?[A-Za-z_][\w.\[\]<>?]*+[ \t]++(?==) )?
          (?P<operator> :=|=>|\+=|=(?![=~])|:(?![:/]) ) )
    """,
    regex.VERBOSE | regex.ASCII,
)
_TERM_RE = regex.compile(
    r"""
    [ \t]*+ [|>][+-]? [ \t]*+\r?\n (?P<indent>[ \t]++) (?P<quoted>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    |
    (?: [ \t]*+\(\s*+ | [ \t]*+\\?\r?\n\s*+(?=["'])(?!["'][^"'\n]*+["'][ \t]*+[:=]) | [ \t]*+ )
    (?: [bfru@]{0,2}
        (?: "{3}(?P<quoted>(?:[^"]++|"(?!""))*+)"{3} | '{3}(?P<quoted>(?:[^']++|'(?!''))*+)'{3}
          | "(?P<quoted>(?:[^"\\\n]++|\\.)*+)" | '(?P<quoted>(?:[^'\\\n]++|\\.)*+)' | `(?P<quoted>[^`\n]*+)` )
      | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>()\[\]{}])++) (?P<call>[(\[])? )
    """,
    regex.VERBOSE | regex.ASCII,
)
# A key-value pair nested in a value. The alternative without a `name` group matches the password in a URL.
_INNER_PAIR_RE = regex.compile(
    r"""//[^\s/:@]*+:(?P<value>[^\s/@]++)@|(?<=[\s"';&?-])(?P<name>\w++)=(?P<value>[^\s"'`;&]++)""",
    regex.ASCII,
)
# Separators allowed between an entry's name and the "value" keyword.
_ENTRY_SEPARATOR_RE = regex.compile(r"""(?:</\w++>)?[\s,"']*+""")
_CONCAT_OPERATOR_RE = regex.compile(r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+""")
_COMMA_RE = regex.compile(r"[ \t]*+,\s*+")
_STATEMENT_END_RE = regex.compile(r"[ \t)]*+(?:[;#\r\n]|//|\Z)")
_VARIABLE_REF_RE = regex.compile(
    r"[$#]?\{(?P<name>[\w.]++)\}|\$(?P<name>\w++)|%\((?P<name>\w++)\)s", regex.ASCII
)


@dataclass(eq=False)
class Constant:
    """A constant-folded value, with the spans of its own literals and the earlier constants it references.

    `as_name` is the text shortened by `folded_name`, used when it names an entry. It does not affect the value's score.
    """

    value: Value = Value()
    as_name: str = ""
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Constant"] = field(default_factory=list)

    def append(self, text: str) -> None:
        """Append text to the folded value."""
        self.value += Value.of(text)
        self.as_name = folded_name(self.as_name + text)

    def include(self, source: "Constant") -> None:
        """Append an earlier constant to the folded value and record it as a source."""
        self.value += source.value
        self.as_name = folded_name(self.as_name + source.as_name)
        self.quoted |= source.quoted
        self.sources.append(source)


def iter_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield (name, constant) for each constant assignment, in order. A non-constant assignment unbinds the name."""
    bindings: dict[str, Constant] = {}
    pos, entry_name = 0, None
    while target := _TARGET_RE.search(text, pos):
        names = [*target.captures("earlier"), target["name"]]
        if len(names) > 1 and (
            unpacked := _read_tuple(text, target.end(), names, bindings)
        ):
            pairs, pos = unpacked
            yield from _bind_constants(pairs, bindings)
            continue
        name, constant = target["name"], Constant()
        if (
            entry_name
            and name.lower() == "value"
            and _ENTRY_SEPARATOR_RE.fullmatch(text, pos, target.start())
        ):
            name = entry_name
        if target["operator"] == "+=" and name in bindings:
            constant.include(bindings[name])
        pos = _read_concatenation(text, target.end(), bindings, constant)
        is_unclosed = target["element"] is not None and not text.startswith("</", pos)
        entry_name = constant.as_name if name.lower() in ("key", "name") else None
        inner_pairs = list(_iter_inner_pairs(text, target.end(), pos, bindings))
        yield from _bind_constants(
            {name: Constant() if is_unclosed else constant}, bindings
        )
        yield from inner_pairs


def _bind_constants(
    pairs: dict[str, Constant], bindings: dict[str, Constant]
) -> Iterator[tuple[str, Constant]]:
    for name, constant in pairs.items():
        if name and constant.value.outline:
            bindings[name] = constant
            yield name, constant
        else:
            bindings.pop(name, None)


def _read_tuple(
    text: str, pos: int, names: list[str], bindings: dict[str, Constant]
) -> tuple[dict[str, Constant], int] | None:
    """Parse a tuple unpacking. Return the values by name and the end offset, or None if the counts do not match."""
    pairs = {}
    for name, delimiter_re in zip(
        names, [_COMMA_RE] * (len(names) - 1) + [_STATEMENT_END_RE]
    ):
        pairs[name] = Constant()
        if not (
            delimiter := delimiter_re.match(
                text, _read_concatenation(text, pos, bindings, pairs[name])
            )
        ):
            return None
        pos = delimiter.end()
    return pairs, delimiter.start()


def _iter_inner_pairs(
    text: str, start: int, end: int, bindings: dict[str, Constant]
) -> Iterator[tuple[str, Constant]]:
    for pair in _INNER_PAIR_RE.finditer(text, start, end):
        constant = Constant()
        _read_literal(text, *pair.span("value"), bindings, constant)
        yield pair["name"] or "password", constant


def _read_concatenation(
    text: str, pos: int, bindings: dict[str, Constant], constant: Constant
) -> int:
    """Fold the terms starting at `pos` into `constant`, stopping at the first non-constant. Return the end offset."""
    while term := _TERM_RE.match(text, pos):
        pos = term.end()
        if term["call"]:
            break
        if term["bare"] in bindings:
            constant.include(bindings[term["bare"]])
        else:
            constant.quoted |= term["bare"] is None
            _read_literal(
                text,
                *term.span("bare" if term["bare"] else "quoted"),
                bindings,
                constant,
            )
        if not (concat_op := _CONCAT_OPERATOR_RE.match(text, pos)):
            break
        pos = concat_op.end()
    return pos


def _read_literal(
    text: str, start: int, end: int, bindings: dict[str, Constant], constant: Constant
) -> None:
    references = [
        match
        for match in _VARIABLE_REF_RE.finditer(text, start, end)
        if match["name"] in bindings
    ]
    for reference in [*references, None]:
        stop = reference.start() if reference else end
        if start < stop:
            constant.append(text[start:stop])
            constant.literals.append((start, stop))
        if reference:
            constant.include(bindings[reference["name"]])
            start = reference.end()
