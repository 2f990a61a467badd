"""Text helpers."""

# The uppercase letters of ISO-8859-1 (the encoding of delivered files), plus the capital sharp s.
_UPPERCASE_LETTERS = (
    "".join(letter for letter in map(chr, range(256)) if letter.isupper()) + "ẞ"
)


def lower_latin(text: str) -> str:
    """Lowercase the Western European letters in the text.

    Spark's built-in ``lower`` first loads the case mappings for all scripts, which takes seconds on every executor.
    """
    return f"translate({text}, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}')"
