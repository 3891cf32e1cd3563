"""marquee: rank the titles each film or television person is best known for, on Spark.

The library turns four raw dumps (people, titles, ratings and credits) into labelled
person-title candidates, derives billing, popularity, genre and co-star graph-embedding
features, fits a class-balanced logistic ranking model and scores each person's top
picks against their published "known for" list.

Layout:

* ``marquee.sources``   -- reading dumps, landing typed tables, artefact sinks and caches.
* ``marquee.functions`` -- Column -> Column building blocks (parsing, scalar features, vectors).
* ``marquee.operators`` -- DataFrame -> DataFrame operators (credits, labels, graph, ranking, model).
* ``marquee.plans``     -- the end-to-end jobs and the named queries built from them.
* ``marquee.streaming`` -- intentionally empty: every job rebuilds from full snapshots.
"""

__version__ = "0.1.0"
