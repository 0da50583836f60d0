-- Each appointment's last change in the feed.
SELECT *
FROM appointment_feed
QUALIFY row_number() OVER (PARTITION BY appointmentid
                           ORDER BY changeddatetime DESC, changeid DESC) = 1
