"""Policyholder analysis: name-join audits, fuzzy matching, entity resolution and win-backs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from lapsewatch.functions.dates import elapsed_days
from lapsewatch.functions.status import INACTIVE
from lapsewatch.functions.text import fold_name
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.ordered import OrderedGroups, min_after
from lapsewatch.operators.similarity import one_edit_pairs
from lapsewatch.plans import programs
from lapsewatch.plans.households import HOLDER
from lapsewatch.plans.programs import CODE, holder_id
from lapsewatch.storage.scratch import materialize


def audit_holder_links(export: DataFrame, roster: DataFrame) -> DataFrame:
    """Count programs, documents, members and plans per name, and report which tables contain it.

    Multiple documents suggest different people sharing a name. Multiple plans fan out the name's
    feature rows.
    """
    export_counts = export.groupBy(HOLDER).agg(
        count_distinct(CODE).alias("programas"),
        count_distinct(holder_id(col("documento_cliente"))).alias("documentos"),
    )
    roster_counts = roster.groupBy(col("nombre_tomador").alias(HOLDER)).agg(
        count("*").alias("inscritos"),
        count_distinct(struct("plan_exequial", "profesion_tomador")).alias("planes"),
    )
    match_status = (
        when(isnull("inscritos"), "export_only")
        .when(isnull("programas"), "roster_only")
        .otherwise("both")
    )
    has_name = isnotnull(HOLDER)
    audit = export_counts.filter(has_name).join(
        roster_counts.filter(has_name), HOLDER, "full"
    )
    return audit.withColumn("enlace", match_status).fillna(0)


def suggest_name_matches(export: DataFrame, roster: DataFrame) -> DataFrame:
    """Find all roster names within edit distance 1 of each holder that has no exact match.

    Case, acute accents and whitespace are normalized before comparison.
    """
    roster_names = materialize(roster.select("nombre_tomador").dropna().distinct())
    unmatched = (
        export.select(HOLDER)
        .dropna()
        .distinct()
        .join(roster_names, col(HOLDER) == col("nombre_tomador"), "left")
        # An anti join would be pushed below the distinct and shuffle every row of a hot key.
        .filter(isnull("nombre_tomador"))
    )
    pairs = one_edit_pairs(
        unmatched.select(HOLDER, fold_name(HOLDER).alias("probe")),
        roster_names.withColumn("text", fold_name("nombre_tomador")),
    )
    return pairs.select(HOLDER, "nombre_tomador", col("distance").alias("distancia"))


def identity_clusters(export: DataFrame) -> DataFrame:
    """Cluster export rows into customers by transitive matches on name or document.

    `grupo` is the cluster's lowest row ID, `filas` its row count and `nombres` its distinct name
    count. Each name and document is represented by the first row that contains it, and each row is
    an edge between its two representatives. This avoids a pairwise self-join, and a typical
    customer with one name and one document adds no edges to the graph.
    """
    rows = export.select(
        "fila",
        nullif(col(HOLDER), lit("")).alias("name"),
        holder_id(col("documento_cliente")).alias("document"),
    )
    edges = rows
    for join_key, endpoint in (("name", "a"), ("document", "b")):
        first_rows = rows.groupBy(join_key).agg(F.min("fila").alias(endpoint))
        edges = LookupTable(first_rows, [join_key]).join_to(edges, source=rows)
    edges = materialize(edges.select("fila", "a", "b"))

    row_nodes = edges.withColumn("node", coalesce("a", "b", "fila"))
    clustered = lookup_join(
        row_nodes, connected_components(edges.select("a", "b")), ["node"]
    ).select(
        "fila",
        coalesce("component", "node").alias("grupo"),
        (col("fila") == col("a")).alias("introduces_name"),
    )
    members = materialize(clustered)
    cluster_sizes = members.groupBy("grupo").agg(
        count("*").alias("filas"), count_if("introduces_name").alias("nombres")
    )
    return lookup_join(members, cluster_sizes, ["grupo"]).select(
        "fila", "grupo", "filas", "nombres"
    )


def winbacks(export: DataFrame) -> DataFrame:
    """For each cancellation, find the holder's next application under a different program code.

    `dias` is the number of days between the two. Applications and cancellations are ordered in one
    timeline per document. If the next application is for the cancelled program itself, the next
    one with a different code is used. Both lookups are running minima, which avoids joining
    cancellations to applications.
    """
    time_columns = ["fecha_solicitud", "fecha_rescindido"]
    rows = programs.clean_export(
        export, ["fila", CODE, "id_tomador", "estado", *time_columns]
    )
    cancelled_at = when(col("estado") == INACTIVE, col("fecha_rescindido"))
    # On a timestamp tie, an application (0) sorts before a cancellation (1), so isn't a win-back.
    event_columns = posexplode(array("fecha_solicitud", cancelled_at)).alias(
        "kind", "time"
    )
    events = rows.select("fila", CODE, "id_tomador", event_columns).dropna()

    is_application = col("kind") == 0
    next_application = col("upcoming")
    code_changes = next_application[CODE] != col(CODE)
    timeline = (
        OrderedGroups.of(events, ["id_tomador"], ["time", "kind", "fila"])
        .with_running(
            upcoming=min_after(when(is_application, struct("time", "fila", CODE)))
        )
        .with_running(
            change=min_after(when(is_application & code_changes, next_application))
        )
        .rows()
    )
    winback = when(code_changes, next_application).otherwise(col("change"))
    return timeline.filter(~is_application).select(
        "fila",
        CODE,
        "id_tomador",
        winback[CODE].alias("nuevo_programa"),
        elapsed_days(col("time"), winback["time"]).alias("dias"),
    )
