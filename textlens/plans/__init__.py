"""Reports and jobs as functions of (spark, tables_dir) returning a DataFrame.

``corpus`` profiles and checks the raw corpus, ``cleaning`` builds cleaned
text and term statistics, ``splits`` makes splits and model inputs,
``scoring`` scores requests and evaluates stored model outputs, ``logs``
resolves training logs, ``models`` trains and applies classifiers and
``streams`` runs the streaming pipelines to completion.
"""
