"""Jobs that prepare large text corpora for language-model training.

Each module holds one operator with its own interface and the job that applies it to the
corpus tables. Executors need this package importable, like the rest of the library.
"""
