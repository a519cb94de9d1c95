"""A lexer that finds source code and configuration assignments anywhere in a text.

Supports ``name = value`` and its variants (``:``, ``:=``, ``=>``, ``+=``), quoted keys, subscripts, string type
annotations, XML elements, ``name``/``value`` pairs and settings inside strings. Constants are propagated
through aliases, concatenation and interpolation.
"""

import re
from dataclasses import dataclass, field
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*"

_OPERATOR = re.compile(
    rf"""(?P<ignored> [=!<>]==? | :: | :// )
    | : [ \t]* &? (?i: str | string | bytes | final | optional\[str\] ) [ \t]* =
    | \+= | := | => | [=:]
    | <(?P<element>{_NAME})> (?= [^<\n]+ </(?P=element)> )""",
    re.VERBOSE,
)
_TARGET = re.compile(rf"""(?<![\w.])({_NAME})(?:["']\]?|[ \t]+string)?[ \t]*\Z""")

# Matches the quoted string or bare value after an operator, unless the next assignment starts there.
_TERM = re.compile(
    rf"""[ \t]* (?:
        (?P<prefix>[bfru]{{0,2}}) (?P<quote>"{{3}}|'{{3}}|["'`]) (?P<string>(?:\\.|[^\\\n])*?) (?P=quote)
      | (?! (?<=[ \t]) -* {_NAME} [ \t]* (?: =[ \t]*[^=\s] | :\s ) )
        (?P<bare> (?: \$\{{\w+\}} | (?![?&]\w+=) [^\s"'`,;<>()\[\]{{}}] )+ ) (?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""[ \t]*(?:\+\s*|\.\.?[ \t](?=[$"'])|[ \t](?=["']))""")
_VARIABLE = re.compile(r"\$\{(?P<certain>\w+)\}|\$(?P<possible>\w+)")
_FORMAT_FIELD = re.compile(r"\{(?P<certain>[^{}]+)\}")

# Maximum number of characters before an operator to search for the target name.
_TARGET_LOOKBACK_CHARS = 120

# In name/value pairs, these keys supply the target name for the ``value`` assignment that follows.
_LABELS = ("name", "key")


class Literal(NamedTuple):
    """The span of a literal value in the text, excluding quotes."""

    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """A target name, the literals assigned to it, and the earlier assignments its value references."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in dependency order. Each name resolves to its most recent assignment."""
    lexer = _Lexer(text)
    lexer.scan(0, len(text))
    return lexer.found


class _Lexer:
    def __init__(self, text: str):
        self.text = text
        self.found: list[Assignment] = []
        self._constants: dict[str, Assignment] = {}

    def scan(self, position: int, end: int) -> None:
        label = None
        while operator := _OPERATOR.search(self.text, position, end):
            target = _TARGET.search(
                self.text,
                max(position, operator.start() - _TARGET_LOOKBACK_CHARS),
                operator.start(),
            )
            name = operator["element"] or target and target[1]
            position = operator.end()
            if operator["ignored"] or not name:
                continue
            assignment = Assignment(
                label if label and name.lower() == "value" else name
            )
            if operator[0] == "+=" and name in self._constants:
                assignment.sources.append(self._constants[name])
            position = self._read_value(assignment, position, end)
            self._constants[name] = assignment
            self.found.append(assignment)
            is_label = name.lower() in _LABELS and assignment.literals
            label = self.text[slice(*assignment.literals[0][:2])] if is_label else None

    def _read_value(self, assignment: Assignment, position: int, end: int) -> int:
        """Parse concatenated terms into ``assignment`` and return the end offset.

        Parsing stops at a function call because its return value is unknown.
        """
        while (term := _TERM.match(self.text, position, end)) and not term["call"]:
            if term["bare"] in self._constants:
                assignment.sources.append(self._constants[term["bare"]])
            else:
                self._read_term(assignment, term)
            concat_operator = _CONCATENATION.match(self.text, term.end(), end)
            if not concat_operator:
                return term.end()
            position = concat_operator.end()
        return term.end() if term else position

    def _read_term(self, assignment: Assignment, term: re.Match) -> None:
        """Split a term into interpolated variables and the literals between them."""
        quoted = term["string"] is not None
        start, end = span = term.span("string" if quoted else "bare")
        variable_pattern = _FORMAT_FIELD if "f" in (term["prefix"] or "") else _VARIABLE
        boundaries = [start]
        for variable in variable_pattern.finditer(self.text, start, end):
            source = self._constants.get(variable[variable.lastgroup])
            if source:
                assignment.sources.append(source)
            if source or variable["certain"] or variable.span() == span:
                boundaries += variable.span()
        boundaries.append(end)
        literal_spans = zip(boundaries[::2], boundaries[1::2])
        assignment.literals += [
            Literal(span_start, span_end, quoted)
            for span_start, span_end in literal_spans
            if span_start < span_end
        ]
        if quoted:
            self.scan(start, end)
