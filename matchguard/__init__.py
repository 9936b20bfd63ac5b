"""matchguard: a Spark-native football match-integrity screen.

Landed league results with betting odds and cup scoreboard documents are
cleaned, enriched with odds-movement and point-in-time team-form features,
screened by rule flags, and scored 0-100 by a blend of an isolation forest,
a random forest and a logistic regression.  Reports, statistical tests and
outlier analysis sit on top.  Everything is DataFrame operators.
"""

#: Published tables of another version are not reused; raise it when results change.
__version__ = "0.3"
