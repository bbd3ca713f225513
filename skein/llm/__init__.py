"""Operations for building language-model training corpora.

Each module holds one operation over a table of documents (``doc_id``,
``text`` and metadata) and a ``*_query`` function of ``(spark, tables_dir)``
that applies it to the whole ``documents`` table.
"""
