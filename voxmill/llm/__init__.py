"""Operators that prepare a text corpus for training language models.

Document DataFrames require ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is
treated as empty, each input row produces one output row even if its id is null or duplicated, and empty input
produces empty output. Other columns are ignored, or passed through by operators that return documents.

Text is never truncated. Each document is processed by a single task, in time and memory linear in its length:
up to about 100 bytes of memory per input byte, so a 10 MB text may need 1 GB outside the JVM.

The rest of the library does not depend on this package.
"""
