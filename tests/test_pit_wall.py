"""Standings of a made-up race whose packets arrive late, in parts and with a flashback."""

from paddock import schemas
from paddock.plans import pit_wall
from paddock.sources.tables import Tables

from .builders import EMPTY_LAP_CAR, lap_car
from .world import RACE, T0, write_world


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_packets_and_flashbacks_correct_the_standings(spark, tmp_path):
    world, root, folder = (str(tmp_path / name) for name in ("world", "feed", "out"))
    whole = Tables(spark, write_world(spark, world))

    def arrive(name, packets):
        packets.repartition(2).write.mode("append").parquet(f"{root}/{name}.parquet")

    def follow():
        pit_wall.start_standings(pit_wall.packet_feed(spark, root, 1), folder).awaitTermination()
        return rows_of(pit_wall.read_standings(spark, folder))

    arrive("lap_packets", whole.lap_packets.where("frame_id > 5"))
    arrive("car_status_packets", whole.car_status_packets)
    arrive("session_packets", whole.session_packets.limit(0))
    assert follow() == []  # nobody knows yet that this is a race
    arrive("session_packets", whole.session_packets)
    arrive("lap_packets", whole.lap_packets.where("frame_id <= 5"))
    want = [(RACE, car, lap, 30.0 * lap + 5, place, 0.0, None if place == 1 else 0.0, int(car == 2 and lap > 1), tyre)
            for place, car, tyres in ((1, 0, ["Soft"] * 3), (2, 2, ["Medium", "Hard", "Hard"]))
            for lap, tyre in enumerate(tyres, 1)]
    assert follow() == sorted(want, key=repr) == rows_of(pit_wall.race_standings(whole))
    assert follow() == sorted(want, key=repr)  # nothing new arrived

    cars = [EMPTY_LAP_CAR] * 20
    cars[0] = lap_car(lap=2, current=20.0)
    arrive("lap_packets", spark.createDataFrame([(90, 2, RACE, 58.0, 11, 0, T0, T0, "c1", cars)], schemas.LAP_PACKETS))
    laps = [r[1:5] for r in follow()]
    assert laps == [(0, 1, 35.0, 1), (2, 1, 35.0, 2), (2, 2, 65.0, 1), (2, 3, 95.0, 1)]


def test_stream_equals_one_run_over_everything(spark, sf001):
    got = rows_of(pit_wall.pit_wall(spark, sf001))
    assert got == rows_of(pit_wall.race_standings(Tables(spark, sf001))) and got
