"""Text corpus preprocessing for language model training: filters, scanners and a tokenizer.

Operators take DataFrames with `doc_id` and `text` columns (`url` or `html` for pages). Null text is
treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and texts are processed in full.
Offsets are in code points and end-exclusive. Output columns overwrite any input columns with the
same name.
"""
