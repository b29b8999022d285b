"""Operators that turn a table of raw documents into training data for language models.

``surrogates``       pseudonymizes PII with keyed surrogate values
``language``         identifies each text's language by cross-parsing
``licenses``         detects license notices with a set-similarity join
``secrets``          detects credentials, including under nested encodings
``bpe``              encodes, edits and decodes texts as byte-level BPE tokens
``line_dedup``       deduplicates chunks of lines across the corpus
``decontamination``  detects benchmark items, even with altered names and numbers
``fingerprints``     hashes texts as multisets of paragraphs
``jaccard``          clusters near-duplicates by the Jaccard similarity of their shingles
``quality``          scores documents by co-training on content and metadata
``queries``          applies these operators to a directory of Parquet tables

Every operator reads only ``doc_id``, ``text`` and the columns named in its docstring, so extra
columns never collide with its internal ones. Empty input gives an empty result with the usual
schema. Texts are never truncated, regardless of length.
"""
