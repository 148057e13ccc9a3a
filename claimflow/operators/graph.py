"""Households: patients linked through shared member ids.

Nodes are patient ids and member ids; an EDI line naming both adds an edge.
Long chains of families need few rounds, see
:mod:`claimflow.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.components import connected_components

# Put before ids to tell the kinds apart.  Patients sort first, so the least node of a component is a patient.
PATIENT, MEMBER = "1", "2"


def link_components(edges: DataFrame, patients: DataFrame) -> DataFrame:
    """Component of every patient: least patient id, patient and member counts.

    ``edges``: (patient_id, member_id) pairs, both non-NULL.
    ``patients``: distinct non-NULL patient ids (including ones without members).
    """
    ends = edges.select(F.concat(F.lit(PATIENT), "patient_id").alias("src"), F.concat(F.lit(MEMBER), "member_id").alias("dst"))
    nodes = connected_components(ends)
    is_patient = F.col("node").startswith(PATIENT)
    sizes = nodes.groupBy("component").agg(F.count_if(is_patient).alias("patients"), F.count_if(~is_patient).alias("members"))
    linked = nodes.filter(is_patient).join(sizes, "component")
    linked = linked.select(F.substring("node", 2, 2**31 - 1).alias("patient_id"), F.substring("component", 2, 2**31 - 1).alias("least"), "patients", "members")
    return patients.join(linked, "patient_id", "left").select(
        "patient_id",
        F.coalesce("least", "patient_id").alias("component_id"),
        F.coalesce("patients", F.lit(1)).cast("bigint").alias("component_patients"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("component_members"),
    )
