"""Column functions: string splitting, lengths, fingerprints and rendering."""

from streamlens.functions.text import split_keep_inner, split_lines, utf16_length
from streamlens.functions.hashing import string_hash32, hash_times_int, hash_times_double
from streamlens.functions.render import double_text, reading_text

__all__ = [
    "split_keep_inner", "split_lines", "utf16_length",
    "string_hash32", "hash_times_int", "hash_times_double",
    "double_text", "reading_text",
]
