-- Accepted start-to-stop pairs as half-open media intervals.
SELECT userId, videoId, sessionId, prevEvent AS openingEvent, eventName AS closingEvent,
       prevTime AS segmentStart, currentTime AS segmentEnd, watchedSeconds,
       prevTimestamp AS startTimestamp, "timestamp" AS endTimestamp
FROM (@annotated_events@) a
WHERE isValidSegment
