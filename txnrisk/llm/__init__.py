"""Text corpus preprocessing for language-model training.

Operators take ``docs``: a DataFrame with a string ``text`` column and an integer ``doc_id`` column.
Unless documented otherwise, every operator follows these rules:

* Each input row produces one output row, so duplicates are preserved and an empty input produces
  an empty result with the full schema.
* Other columns pass through unchanged, regardless of content. An input column with the same name
  as an output column is overwritten.
* Null text is treated as an empty string, and a null ``doc_id`` is treated as a regular id.
* Texts are never truncated, regardless of length.
* Invalid UTF-8 bytes, which are common in crawled pages, are decoded as U+FFFD.

Nothing else in the library depends on this package.
"""
