"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface: web archives
(``archive``), language identification (``language``), near-duplicate search
(``jaccard``), benchmark decontamination (``decontaminate``), secret scanning
(``secrets``), sequence packing (``packing``), main-text extraction
(``extract``), token counting (``tokencount``), vector search (``neighbors``),
chat formatting (``chat``), conversation repair (``repair``), near-duplicate
search by sketches (``sketches``) and clustering (``centroids``). ``jobs``
applies them to stored tables.
"""
