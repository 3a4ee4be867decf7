"""Analyses of blog post length, publishing cadence and vocabulary.

Functions in this package share three DataFrame schemas. ``texts`` has ``post_id``, ``blog_id`` and
single-line plain ``text``. ``stats`` has ``blog_id``, ``post_id``, the post number ``num``,
``published`` and the word count ``wc``. ``stopwords`` has distinct lower-case ``word`` values.
"""
