"""Odd documents, made up for the tests: (doc_id, text, source)."""

#: Null and empty texts and ids, a repeated row, blanks, signs that tokenizers treat apart, and a very long text.
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(60_000))
ODD = [
    (1, None, "a"), (2, "", None), (None, "no id here", "a"), (3, "  two  blanks\tand\ttabs \n", "a"), (3, "  two  blanks\tand\ttabs \n", "a"),
    (4, "Größe ΣΑΣ 中文 😀 ▁ sign<|endoftext|>x <s> \u00a0 don't", "b"), (5, "\n\n\n", "b"), (6, LONG, "b"), (7, "x", None),
]
