"""Chat template for serialising and parsing turns made up of typed content parts.

A turn is `<|turn|>ROLE<|body|>CONTENT<|end|>` followed by a newline. Each attachment is written as a placeholder, such
as `<|image|>`, that a model later expands into many tokens. To prevent marker injection, roles and text are escaped:
backslashes are doubled, and a backslash is inserted after the first character of each control string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

TURN_START = "<|turn|>"
BODY_START = "<|body|>"
TURN_END = "<|end|>\n"

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
ATTACHMENT_TYPE = "struct<type string, uri string, position bigint, tokens bigint>"

# Matches a backslash, or the first character of a template marker or of a special token used by common tokenizers.
_CONTROL_START = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, BODY_START, TURN_END))), re.DOTALL
)


class Attachment(NamedTuple):
    """An attachment's type and URI, its placeholder's offset in code points, and its expanded token count."""

    type: str
    uri: str | None
    position: int
    tokens: int


@dataclass(frozen=True)
class MediaCosts:
    """A model's token costs for attachments. An attachment with an unknown or invalid size costs `default_tokens`."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    default_tokens: int = 256


class PartVisitor:
    """Flattens the parts of one turn into `content` and `attachments`. Each part type has a `visit_` method."""

    def __init__(self, costs: MediaCosts):
        self.costs = costs
        self.content = ""
        self.attachments = []

    def visit(self, parts: Iterable[Mapping | None]) -> None:
        """Dispatch non-null parts by type, defaulting to text. An unknown type becomes an attachment of that type."""
        for part_type, group in groupby(
            filter(None, parts), key=lambda part: part.get("type") or "text"
        ):
            if part_type == "text":
                # A control string could span adjacent text parts, so concatenate them before escaping.
                self.visit_text(
                    {"text": "".join(part.get("text") or "" for part in group)}
                )
            else:
                for part in group:
                    getattr(self, f"visit_{part_type}", self.visit_other)(part)

    def visit_text(self, part: Mapping) -> None:
        self.content += escape(part["text"])

    def visit_image(self, part: Mapping) -> None:
        n_cols, n_rows = (
            math.ceil(_get_media_size(part, dim) / self.costs.patch_pixels)
            for dim in ("width", "height")
        )
        self.attach("<|image|>", part, n_cols * n_rows)

    def visit_audio(self, part: Mapping) -> None:
        self.attach(
            "<|audio|>",
            part,
            math.ceil(_get_media_size(part, "seconds") * self.costs.tokens_per_second),
        )

    def visit_document(self, part: Mapping) -> None:
        self.attach(
            "<|document|>",
            part,
            _get_media_size(part, "pages") * self.costs.tokens_per_page,
        )

    def visit_other(self, part: Mapping) -> None:
        self.attach("<|attachment|>", part, 0)

    def attach(self, placeholder: str, part: Mapping, n_tokens: int) -> None:
        n_tokens = n_tokens or self.costs.default_tokens
        self.attachments.append(
            Attachment(part["type"], part.get("uri"), len(self.content), n_tokens)
        )
        self.content += placeholder


def escape(text: str) -> str:
    return _CONTROL_START.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn_header(role: str) -> str:
    return f"{TURN_START}{escape(role)}{BODY_START}"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn in a formatted text. Placeholders are left unchanged."""
    return (
        (unescape(turn[1]), unescape(turn[2])) for turn in _TURN.finditer(formatted)
    )


def _get_media_size(part: Mapping, field: str) -> float:
    value = part.get(field) or 0
    return value if 0 < value < 2**31 else 0
