"""Typed content parts of a chat message, and a visitor that renders each as a chat template piece."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")


def escape(text: Column) -> Column:
    r"""Escape ``<|`` as ``<\|``, treating null as empty. Existing escapes gain a backslash, so this is reversible."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def text_part(text: Column) -> Column:
    """Build a content part containing only ``text``."""
    values = {"type": F.lit("text"), "text": text}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def piece(
    piece_type: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    """Build a template piece: a struct holding formatted text and its expanded token count."""
    uri = F.lit(uri).cast("string").alias("uri")
    return F.struct(
        F.lit(piece_type).alias("type"),
        text.alias("text"),
        tokens.cast("long").alias("tokens"),
        uri,
    )


def _ceil_units(amount: Column) -> Column:
    """Round ``amount`` up, defaulting to 1 if it is null, NaN or outside [1, 2**28]."""
    return F.when(amount.between(1, 2**28), F.ceil(amount)).otherwise(1)


@dataclass(frozen=True)
class PartVisitor:
    """Builds the expression that renders a content part. Override a ``visit_`` method to support another model."""

    text_bytes_per_token: float = 4
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part according to its type. Null parts and unknown types are treated as text."""
        result = self.visit_text(part)
        for part_type in ATTACHMENT_TYPES:
            result = F.when(
                part.type == part_type, getattr(self, f"visit_{part_type}")(part)
            ).otherwise(result)
        return result

    def visit_text(self, part: Column) -> Column:
        """Render escaped text with an estimated token count."""
        n_bytes = F.coalesce(F.octet_length(part.text), F.lit(0))
        return piece(
            "text", escape(part.text), F.ceil(n_bytes / self.text_bytes_per_token)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patch_cols, patch_rows = (
            _ceil_units(pixels / self.image_patch_pixels)
            for pixels in (part.width, part.height)
        )
        return piece("image", F.lit("<|image|>"), patch_cols * patch_rows, part.uri)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        return piece(
            "audio",
            F.lit("<|audio|>"),
            _ceil_units(part.seconds * self.audio_tokens_per_second),
            part.uri,
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return piece(
            "document",
            F.lit("<|document|>"),
            _ceil_units(part.pages) * self.tokens_per_page,
            part.uri,
        )
