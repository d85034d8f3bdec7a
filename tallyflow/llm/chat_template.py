"""A grammar-based chat template that validates rendered text with a round-trip parse.

    chat    = begin turn*
    turn    = opener(role) content closer(role) | role_opener content role_closer content other_closer
    content = any text without a control string, in which "&#60;" encodes "<", and so on

Content is written verbatim if it parses back unchanged. Otherwise it is escaped at the lowest
escape level for which the round trip recovers the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """The role and message text of one conversation turn."""

    role: str
    text: str


class RenderedChat(NamedTuple):
    """The rendered text, the code point spans included in the loss, and the number of escaped turns."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the template's grammar."""


class ChatTemplate:
    """Delimits turns with control strings.

    ``markers`` maps each known role to its opener and closer. Any other role name is written between
    the first two ``other_markers``. Text from ``trained_roles`` is included in the loss.
    """

    def __init__(
        self,
        begin: str,
        markers: Mapping[str, tuple[str, str]],
        other_markers: tuple[str, str, str],
        trained_roles: Sequence[str] = ("assistant",),
    ):
        self._begin = begin
        self._markers = dict(markers)
        self._other_markers = other_markers
        self._trained_roles = frozenset(trained_roles)
        self._roles = {opener: role for role, (opener, _) in markers.items()}
        control_strings = {
            begin,
            *other_markers,
            *(marker for pair in markers.values() for marker in pair),
        }
        if not all(control_strings) or len({*self._roles, other_markers[0]}) <= len(
            markers
        ):
            raise ValueError(
                "Markers must not be empty, and no two roles may share an opener"
            )
        control_pattern = "|".join(
            map(
                re.escape,
                sorted(control_strings, key=lambda marker: (-len(marker), marker)),
            )
        )
        reserved_chars = sorted({"&", *"".join(control_strings)})
        reference_pattern = (
            f"&#({'|'.join(str(ord(character)) for character in reserved_chars)});"
        )
        self._control = re.compile(f"({control_pattern})")
        self._reference = re.compile(reference_pattern)
        # Escape levels: nothing, the first character of each control string or reference, or all reserved characters.
        patterns = (
            "(?!)",
            f"(?={control_pattern}|{reference_pattern}).",
            "|".join(map(re.escape, reserved_chars)),
        )
        self._escape_levels = [re.compile(pattern, re.DOTALL) for pattern in patterns]

    def render(self, turns: Sequence[Turn]) -> RenderedChat:
        """Render ``turns`` so that :meth:`parse` recovers them exactly."""
        parts = [self._begin]
        loss_spans = []
        length = len(self._begin)
        n_escaped = 0
        for turn in turns:
            level, (header, content, closer) = self._least_escaped(turn)
            start = length + len(header)
            if turn.role in self._trained_roles:
                loss_spans.append((start, start + len(content)))
            parts += [header, content, closer]
            length = start + len(content) + len(closer)
            n_escaped = n_escaped + (level > 0)
        text = "".join(parts)
        if not self._parses_as(text, list(turns)):
            raise ChatSyntaxError("The template's markers run into each other")
        return RenderedChat(text, loss_spans, n_escaped)

    def parse(self, text: str) -> list[Turn]:
        """Parse a rendered chat into turns, left to right without backtracking."""
        leading_text, *rest = self._control.split(text)
        tokens = zip(rest[::2], rest[1::2])
        if leading_text or _parse_content_after(tokens, self._begin):
            raise ChatSyntaxError("Text before the first turn")
        turns = []
        for opener, content in tokens:
            if opener in self._roles:
                role = self._roles[opener]
                closer = self._markers[role][1]
            elif opener == self._other_markers[0]:
                role = self.unescape(content)
                closer = self._other_markers[2]
                content = _parse_content_after(tokens, self._other_markers[1])
            else:
                raise ChatSyntaxError(f"{opener} opens no turn")
            if _parse_content_after(tokens, closer):
                raise ChatSyntaxError("Text between turns")
            turns.append(Turn(role, self.unescape(content)))
        return turns

    def unescape(self, content: str) -> str:
        """Decode the references to reserved characters in rendered content."""
        return self._reference.sub(lambda match: chr(int(match[1])), content)

    def _least_escaped(self, turn: Turn) -> tuple[int, tuple[str, str, str]]:
        for level, pattern in enumerate(self._escape_levels):
            role, content = (
                (pattern.sub(_to_char_reference, field) for field in turn)
                if level
                else turn
            )
            role_opener, role_closer, other_closer = self._other_markers
            header, closer = self._markers.get(
                turn.role, (role_opener + role + role_closer, other_closer)
            )
            if self._parses_as(self._begin + header + content + closer, [turn]):
                return level, (header, content, closer)
        raise ChatSyntaxError("The template's markers conflict with its escapes")

    def _parses_as(self, text: str, turns: list[Turn]) -> bool:
        try:
            return self.parse(text) == turns
        except ChatSyntaxError:
            return False


def _to_char_reference(character: re.Match) -> str:
    return f"&#{ord(character[0])};"


def _parse_content_after(tokens: Iterator[tuple[str, str]], expected: str) -> str:
    marker, content = next(tokens, ("the end of the text", ""))
    if marker != expected:
        raise ChatSyntaxError(f"Expected {expected} but found {marker}")
    return content


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_markers=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
