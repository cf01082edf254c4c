"""Jobs: the stage plans over a raw input folder, and one function per query.

Each query function takes ``(spark, source_dir)``, reads the delivered tables of
that folder and returns a DataFrame; jobs that must persist (panel, features,
splits, models, scoreboard) write into a :class:`panelcast.sources.TableStore`.
"""
