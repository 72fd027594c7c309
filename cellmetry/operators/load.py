"""How forces depend on a robot's motion and on its place in the workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellmetry.functions import magnitude
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

#: Speed and acceleration whose squared correlation is this close to 1 can't be told apart.
COLLINEAR = 1e-12


def force_motion_model(features: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Least-squares fit of force on speed and acceleration, per run and robot.

    Variances and covariances of the three determine the fit, so one aggregate
    with map-side partial results covers all runs. The model is null where it is not
    unique or explains nothing: fewer than four rows, a constant force, a robot that never
    moves, or an acceleration proportional to speed.
    """
    each = F.array(*[F.struct(F.lit(int(r)).alias("robot_id"), F.col(f"v{r}").alias("v"), F.col(f"a{r}").alias("a"),
                              F.col(f"f{r}").alias("f")) for r in spec.robots])
    s = features.select("run_uuid", F.explode(each).alias("p")).select("run_uuid", "p.*").groupBy("run_uuid", "robot_id").agg(
        F.count(F.lit(1)).alias("n_bins"), F.min("f").alias("lo"), F.max("f").alias("hi"),
        *[F.avg(c).alias(f"m_{c}") for c in "vaf"], *[F.var_pop(c).alias(f"{c}{c}") for c in "vaf"],
        *[F.covar_pop(*c).alias(c) for c in ("va", "vf", "af")])
    vv, aa, ff, va, vf, af = (F.col(c) for c in ("vv", "aa", "ff", "va", "vf", "af"))
    det = vv * aa - va * va
    fits = (F.col("n_bins") >= 4) & (F.col("lo") < F.col("hi")) & (vv > 0) & (aa > 0) & (det > vv * aa * COLLINEAR)
    w = s.withColumns({"speed_weight": F.when(fits, (vf * aa - af * va) / det),
                       "acceleration_weight": F.when(fits, (af * vv - vf * va) / det)})
    left = F.greatest(ff - F.col("speed_weight") * vf - F.col("acceleration_weight") * af, F.lit(0.0))
    left = F.when(F.col("speed_weight").isNotNull(), left)
    return w.select(
        "run_uuid", "robot_id", "n_bins",
        (F.col("m_f") - F.col("speed_weight") * F.col("m_v") - F.col("acceleration_weight") * F.col("m_a"))
        .alias("intercept"), "speed_weight", "acceleration_weight", F.sqrt(left).alias("rmse"),
        F.when(left.isNotNull(), 1 - left / ff).alias("r_squared"))


def workspace_load_map(aligned: DataFrame, edge: int = 100, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and highest force of each robot in every cube of its workspace, over all runs.

    Sums per run come first, so that counting runs needs no second copy of the rows.
    """
    each = F.array(*[F.struct(
        F.lit(int(r)).alias("robot_id"),
        *[(F.floor(F.col(f"{a}_{r}") / edge) * edge).cast("int").alias(f"{a}_from") for a in "xyz"],
        magnitude(*[F.col(f"f{a}_{r}") for a in "xyz"]).alias("force")) for r in spec.robots])
    cube = ["robot_id", "x_from", "y_from", "z_from"]
    per_run = aligned.select("run_uuid", F.explode(each).alias("p")).select("run_uuid", "p.*") \
        .groupBy(*cube, "run_uuid").agg(F.count(F.lit(1)).alias("n"), F.sum("force").alias("total"),
                                        F.max("force").alias("top"))
    return per_run.groupBy(*cube).agg(
        F.sum("n").alias("n_bins"), F.count(F.lit(1)).alias("n_runs"),
        (F.sum("total") / F.sum("n")).alias("mean_force"), F.max("top").alias("max_force"))
