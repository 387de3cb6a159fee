import numpy as np

from termsight import schema
from termsight.plans import diagnostics
from termsight.plans.balance import scaled_rows
from termsight.operators import pca


def test_pca_agrees_with_eigh(spark, tiny_dir):
    rows = pca.complete(scaled_rows(spark, tiny_dir, "train"), schema.FEATURES).toPandas()
    x = rows[schema.FEATURES].to_numpy(float)
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / len(x)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    load = diagnostics.pca_loadings(spark, tiny_dir).toPandas().set_index("feature").loc[schema.FEATURES]
    for i, name in enumerate(["pc1", "pc2"]):
        v = vecs[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(load[name].to_numpy(), v, atol=1e-6)
    ratio = diagnostics.pca_explained_variance(spark, tiny_dir).toPandas().sort_values("component")
    assert np.allclose(ratio.explained_variance_ratio, vals[order[:2]] / vals.sum(), atol=1e-9)
    proj = diagnostics.pca_projection(spark, tiny_dir).toPandas()
    assert abs(proj.pc1.mean()) < 1e-9 and abs(proj.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(proj.pc1, proj.pc2)[0, 1]) < 1e-6 and proj.pc1.var() >= proj.pc2.var()


def test_class_density_sums_to_rows(spark, tiny_dir):
    dens = diagnostics.class_density_2d(spark, tiny_dir).toPandas()
    n_rows = len(diagnostics.pca_projection(spark, tiny_dir).toPandas())
    per_pair = dens.groupby(["x_feature", "y_feature"]).n.sum()
    assert len(per_pair) == 10 and (per_pair == n_rows).all()
    assert dens.x_bin.between(0, 19).all() and dens.y_bin.between(0, 19).all()
