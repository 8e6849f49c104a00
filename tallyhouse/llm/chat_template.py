"""Chat template for serializing conversations: turn markers, reversible escaping and attachment placeholders."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

Part = Mapping[str, Any]


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens of a chat format and the token cost of each attachment type.

    ``reserved`` lists additional special tokens that a tokenizer might interpret. A missing or non-positive size
    defaults to one patch, one second or one page.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "<|end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each special token, even if it is already escaped."""
        return self._disguised.sub(lambda match: f"{match[0]}\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return self._disguised.sub(lambda match: match[0].removesuffix("\\"), text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and content of each turn in a formatted text. Placeholders are preserved."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, content = turn.removeprefix(self.turn_start).partition(
                self.content_start
            )
            yield self.unescape(role), self.unescape(content)

    @cached_property
    def _disguised(self) -> re.Pattern:
        """Regex matching the first character of a special token and any escape backslashes that follow it."""
        template_tokens = (
            self.turn_start,
            self.content_start,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
        )
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*+(?={re.escape(token[1:])})"
                for token in template_tokens + self.reserved
            )
        )


class PartFlattener:
    """A visitor that flattens turns of typed parts into one string, recording attachments and loss spans."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self._pieces: list[str] = []
        self._length = 0
        self._open_text: list[str] = []
        self._trained = False
        self._visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }

    def text(self) -> str:
        """Return the formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part | None]) -> None:
        """Append one turn, visiting its parts in order."""
        self._trained = role == self.template.trained_role
        self._write(
            self.template.turn_start
            + self.template.escape(role)
            + self.template.content_start
        )
        for part in filter(None, parts):
            self._visitors.get(part.get("type") or "text", self.visit_document)(part)
        self._close_text()
        self._write(self.template.turn_end)

    def visit_text(self, part: Part) -> None:
        """Buffer text so adjacent parts are escaped together, preventing special token injection across parts."""
        self._open_text.append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        """Add an image attachment, counting one token per patch."""
        patch_cols, patch_rows = (
            math.ceil(
                _get_size_or_default(part, dimension) / self.template.patch_pixels
            )
            for dimension in ("width", "height")
        )
        self._attach(part, self.template.image, patch_cols * patch_rows)

    def visit_audio(self, part: Part) -> None:
        """Add an audio attachment, with a token count based on its duration."""
        self._attach(
            part,
            self.template.audio,
            math.ceil(
                _get_size_or_default(part, "seconds") * self.template.tokens_per_second
            ),
        )

    def visit_document(self, part: Part) -> None:
        """Add a document attachment, with a token count based on its page count. Also handles unknown part types."""
        self._attach(
            part,
            self.template.document,
            math.ceil(_get_size_or_default(part, "pages"))
            * self.template.tokens_per_page,
        )

    def _attach(self, part: Part, placeholder: str, n_tokens: int) -> None:
        self._close_text()
        attachment = {
            "type": part["type"],
            "uri": part.get("uri"),
            "offset": self._length,
            "n_tokens": n_tokens,
        }
        self.attachments.append(attachment)
        self._write(placeholder)

    def _close_text(self) -> None:
        start = self._length
        self._write(self.template.escape("".join(self._open_text)))
        self._open_text.clear()
        if self._trained and self._length > start:
            self.loss_spans.append({"start": start, "end": self._length})

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self._length += len(fragment)


def _get_size_or_default(part: Part, field: str) -> float:
    value = part.get(field)
    return value if value is not None and 0 < value < math.inf else 1
